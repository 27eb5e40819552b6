SELECT server_id, hostname, server_group, email, owner, sl AS lifecycle_status, managed,
       CASE WHEN run_id = (SELECT max(run_id) FROM snapshot_runs) THEN 'ACTIVE' ELSE 'MISSING' END AS inventory_status,
       run_at AS last_seen, run_id AS last_inventory_run
FROM {{accepted_records}}
UNION ALL
SELECT server_id, hostname, server_group, email, owner, lifecycle_status, managed,
       CASE WHEN inventory_status = 'ACTIVE' AND EXISTS (SELECT 1 FROM snapshot_runs WHERE run_id <> last_inventory_run)
            THEN 'MISSING' ELSE inventory_status END,
       timezone('UTC', last_seen), last_inventory_run
FROM db_servers ANTI JOIN {{accepted_records}} USING (server_id)
