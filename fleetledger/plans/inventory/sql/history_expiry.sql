WITH history AS (
    SELECT 'servers' AS history, run_id FROM server_snapshots
    UNION ALL SELECT 'packages', run_id FROM {{entries}}
    UNION ALL SELECT 'rollup', run_id FROM {{rollup}}
), aged AS (
    SELECT *, run_at < max(run_at) OVER () - INTERVAL 90 DAYS AS expired FROM {{runs}}
)
SELECT history.history, run_at::DATE AS day, count(*) AS rows_before,
       count(*) FILTER (expired) AS rows_deleted, count(*) FILTER (NOT expired) AS rows_after
FROM history JOIN aged USING (run_id)
GROUP BY ALL
