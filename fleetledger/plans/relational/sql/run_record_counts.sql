-- The rows of inventory_run_log, less the time of completion.
SELECT run_id, run_at AS started_at, 'JSON Import' AS source, count(record_id) AS server_count
FROM {{runs}} LEFT JOIN server_snapshots USING (run_id)
GROUP BY run_id, run_at
