SELECT record_id, run_at, uuid, naam, server_group, email, owner, sl, managed, package_count
FROM {{records}} JOIN {{runs}} USING (run_id)
WHERE run_at >= (SELECT max(run_at) FROM {{runs}}) - INTERVAL 180 DAYS
