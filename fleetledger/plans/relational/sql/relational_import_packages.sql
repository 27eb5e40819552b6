SELECT lower(uuid) AS server_id, package, version, release, arch, local_time AS install_time
FROM {{timed_entries}} SEMI JOIN {{accepted_records}} USING (record_id)
WHERE status <> 'invalid' AND (package || version || release || arch) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id, package, version, release, arch ORDER BY position DESC) = 1
UNION ALL
SELECT server_id, package, version, release, arch, install_time
FROM {{stored_links}} ANTI JOIN {{accepted_records}} USING (server_id)
