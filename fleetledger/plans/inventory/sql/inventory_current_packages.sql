SELECT doc_id, uuid, naam, server_group, email, owner, sl, managed, package, version, release, arch,
       utc_time AS installtime, snapshot_date
FROM {{timed_entries}} JOIN {{surviving_runs}} USING (run_id)
WHERE after_run = (SELECT max(run_id) FROM snapshot_runs)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY run_id DESC, record_id DESC, position DESC) = 1
