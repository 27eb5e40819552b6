-- The runs, with their start as a UTC timestamp.
SELECT run_id, snapshot_date, timezone('UTC', started_at) AS run_at
FROM snapshot_runs
