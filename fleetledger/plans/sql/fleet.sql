-- The servers of the latest run.
SELECT * FROM {{sightings}} WHERE run_id = (SELECT max(run_id) FROM server_snapshots)
