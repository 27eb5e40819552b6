WITH seen AS (
    SELECT uuid, owner, run_id AS last_seen, lead(run_id) OVER (PARTITION BY uuid ORDER BY run_id) AS returned_run
    FROM {{sightings}}
)
SELECT uuid, min(run_id) AS first_missed_run, max(run_id) AS last_missed_run, count(*) AS runs_missed, returned_run,
       owner
FROM seen JOIN (SELECT DISTINCT run_id FROM server_snapshots)
  ON run_id > last_seen AND (returned_run IS NULL OR run_id < returned_run)
GROUP BY uuid, last_seen, returned_run, owner
