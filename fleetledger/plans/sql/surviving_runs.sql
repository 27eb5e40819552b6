-- Pairs of a run and the runs whose rows are still in the current tables after it.
SELECT later.run_id AS after_run, earlier.run_id, earlier.snapshot_date
FROM snapshot_runs later JOIN snapshot_runs earlier ON earlier.run_id <= later.run_id
WHERE NOT EXISTS (
    SELECT 1 FROM snapshot_runs other
    WHERE other.run_id BETWEEN earlier.run_id AND later.run_id AND other.snapshot_date <> later.snapshot_date
)
