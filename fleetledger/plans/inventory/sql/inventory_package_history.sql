SELECT record_id, position, run_at, uuid, naam, server_group, email, owner, sl, managed, package, version, release,
       arch, utc_time AS installtime
FROM {{timed_entries}} JOIN {{runs}} USING (run_id)
WHERE run_at >= (SELECT max(run_at) FROM {{runs}}) - INTERVAL 90 DAYS
