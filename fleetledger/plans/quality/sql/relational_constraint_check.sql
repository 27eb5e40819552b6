WITH checked AS (
    SELECT run_id, record_id, 0 AS position,
           unnest(['uuid', 'hostname', 'server_group', 'email', 'owner', 'sl']) AS field,
           unnest([uuid, hostname, server_group, email, owner, sl]) AS value,
           unnest([NULL, 255, 100, 255, 100, 20]) AS max_length
    FROM {{records}}
    UNION ALL
    SELECT run_id, record_id, position, unnest(['name', 'version', 'release', 'arch']),
           unnest([package, version, release, arch]), unnest([255, 100, 100, 50])
    FROM {{entries}}
)
SELECT run_id, record_id, position, field,
       CASE
           WHEN value IS NULL AND field NOT IN ('server_group', 'email', 'owner', 'sl') THEN 'null'
           WHEN length(value) > max_length THEN 'too_long'
           WHEN field = 'uuid' AND NOT regexp_full_match(value, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
               THEN 'format'
       END AS problem
FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT run_id, record_id, position, 'installtime', 'format' FROM {{timed_entries}} WHERE status = 'invalid'
