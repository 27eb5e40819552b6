WITH nested AS (
    SELECT record_id,
           list({'name': package, 'version': version, 'release': release, 'arch': arch, 'installtime': utc_time}
                ORDER BY position) AS packages
    FROM {{timed_entries}} GROUP BY record_id
)
SELECT record_id, uuid, naam, server_group, email, owner, sl, managed, package_count, snapshot_date,
       coalesce(packages, []) AS packages
FROM {{records}} JOIN {{surviving_runs}} USING (run_id) LEFT JOIN nested USING (record_id)
WHERE after_run = (SELECT max(run_id) FROM snapshot_runs)
QUALIFY uuid IS NULL OR row_number() OVER (PARTITION BY uuid ORDER BY run_id DESC, record_id DESC) = 1
