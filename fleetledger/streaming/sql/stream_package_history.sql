SELECT record_id, position, run_at, uuid, owner, package, version, release, arch, utc_time AS installtime
FROM {{timed_entries}} JOIN {{runs}} USING (run_id)
