WITH sizes AS (
    SELECT run_id, snapshot_date, count(record_id) AS records, count(DISTINCT uuid) AS servers,
           row_number() OVER (ORDER BY run_id) AS place
    FROM snapshot_runs LEFT JOIN server_snapshots USING (run_id)
    GROUP BY run_id, snapshot_date
), covered AS (
    SELECT *, servers / (SELECT nullif(max(e.servers), 0) FROM sizes e WHERE s.place - e.place BETWEEN 1 AND 5)
           AS coverage,
           (SELECT max(e.snapshot_date) FROM sizes e WHERE e.place < s.place) AS newest_before
    FROM sizes s
)
SELECT run_id, snapshot_date, records, servers, coverage,
       CASE WHEN records = 0 THEN 'empty' WHEN snapshot_date < newest_before THEN 'outdated'
            WHEN coverage < 0.8 THEN 'partial' ELSE 'ok' END AS verdict
FROM covered
