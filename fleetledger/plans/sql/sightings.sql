-- Each server's last record in each run.
SELECT *
FROM {{records}}
WHERE record_id IN (SELECT max(record_id) FROM server_snapshots WHERE uuid IS NOT NULL GROUP BY run_id, uuid)
