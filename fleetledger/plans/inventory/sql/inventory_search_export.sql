WITH final_runs AS (
    SELECT run_id, snapshot_date FROM {{surviving_runs}} WHERE after_run = (SELECT max(run_id) FROM snapshot_runs)
), listed AS (
    SELECT *, {'name': package, 'version': version, 'release': release, 'arch': arch,
               'installtime': strftime(utc_time, '%Y-%m-%dT%H:%M:%SZ')} AS entry
    FROM {{timed_entries}} JOIN final_runs USING (run_id)
), nested AS (
    SELECT record_id, list(entry ORDER BY position) AS packages FROM listed GROUP BY record_id
)
SELECT 'current_servers' AS target, coalesce(uuid, concat_ws(' ', 'record', run_id, record_id)) AS doc_id,
       json_object('uuid', uuid, 'naam', naam, 'group', server_group, 'email', email, 'owner', owner, 'sl', sl,
                   'managed', managed, 'package_count', package_count, 'snapshot_date', snapshot_date,
                   'extraPackages', coalesce(packages, []))::VARCHAR AS document
FROM {{records}} JOIN final_runs USING (run_id) LEFT JOIN nested USING (record_id)
QUALIFY uuid IS NULL OR row_number() OVER (PARTITION BY uuid ORDER BY run_id DESC, record_id DESC) = 1
UNION ALL
SELECT 'current_packages', doc_id,
       json_object('server', {'uuid': uuid, 'naam': naam, 'group': server_group, 'email': email, 'owner': owner,
                              'sl': sl, 'managed': managed},
                   'package', entry, 'snapshot_date', snapshot_date)::VARCHAR
FROM listed
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY run_id DESC, record_id DESC, position DESC) = 1
UNION ALL
SELECT 'rollup_history',
       run_id || '_' || md5(json_object('group', server_group, 'owner', owner, 'email', email, 'sl', sl,
                                        'managed', managed)::VARCHAR),
       json_object('group', server_group, 'owner', owner, 'email', email, 'sl', sl, 'managed', managed,
                   'server_count', server_count, 'package_count', package_count,
                   'unique_package_count', unique_package_count,
                   '@timestamp', strftime(run_at, '%Y-%m-%dT%H:%M:%SZ'))::VARCHAR
FROM {{rollup}} JOIN {{runs}} USING (run_id)
