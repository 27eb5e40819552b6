WITH nested AS (
    SELECT record_id, count(*) FILTER (reason IN ('unknown_zone', 'bad_datetime')) AS time_warnings,
           list({'name': package, 'version': version, 'release': release, 'arch': arch, 'installtime': utc_time}
                ORDER BY position) AS packages
    FROM {{timed_entries}} GROUP BY record_id
), survivors AS (
    SELECT record_id FROM server_snapshots JOIN {{surviving_runs}} USING (run_id)
    WHERE after_run = (SELECT max(run_id) FROM snapshot_runs)
    QUALIFY uuid IS NULL OR row_number() OVER (PARTITION BY uuid ORDER BY run_id DESC, record_id DESC) = 1
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY record_id) AS position, run_at,
       uuid, naam, server_group, email, owner, sl, managed, coalesce(packages, []) AS packages,
       coalesce(time_warnings, 0)::INT AS time_warnings, record_id IN (SELECT record_id FROM survivors) AS is_current
FROM server_snapshots JOIN {{runs}} USING (run_id) LEFT JOIN nested USING (record_id)
