WITH servers AS (
    SELECT uuid, min(run_id) AS first_run, max(run_id) AS last_run, count(DISTINCT run_id) AS runs_seen,
           last(owner ORDER BY run_id, record_id) AS owner, last(email ORDER BY run_id, record_id) AS email
    FROM server_snapshots WHERE uuid IS NOT NULL GROUP BY uuid
), silence AS (
    SELECT *, (SELECT count(DISTINCT run_id) FROM server_snapshots WHERE run_id > last_run) AS runs_silent FROM servers
)
SELECT uuid, first_run, last_run, runs_seen, runs_silent,
       CASE WHEN runs_silent = 0 THEN 'ACTIVE' ELSE 'MISSING' END AS status, owner, email
FROM silence
