WITH servers AS (
    SELECT * FROM {{file_objects}} WHERE feed = 'inventory'
), listed AS (
    SELECT file_id, position, unnest(json_extract(object, '$.extra_packages[*]')) AS object FROM servers
), needed AS (
    SELECT file_id, position, object, '' AS prefix,
           unnest(['uuid', 'group', 'email', 'owner', 'sl', 'managed', 'extra_packages']) AS needed_key
    FROM servers
    UNION ALL
    SELECT file_id, position, object, 'package.', unnest(['name', 'version', 'release', 'arch', 'installtime'])
    FROM listed WHERE json_type(object) = 'OBJECT'
)
SELECT file_id, prefix || needed_key AS missing_key, count(*) AS objects, min(position) AS first_position
FROM needed WHERE NOT list_contains(json_keys(object), needed_key) GROUP BY ALL
UNION ALL
SELECT file_id, '(malformed)', NULL, NULL FROM {{files}} WHERE feed = 'inventory' AND objects IS NULL
