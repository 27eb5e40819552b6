WITH package_rows AS (
    SELECT DISTINCT f.uuid, f.server_group, f.owner, f.sl, f.managed, package, version, release, arch,
           position IS NOT NULL AS listed
    FROM {{fleet}} f LEFT JOIN {{entries}} USING (record_id)
), facets AS (
    SELECT *, unnest(['server_group', 'owner', 'sl', 'managed', 'arch']) AS dimension,
           unnest([server_group, owner, sl, managed::VARCHAR, arch]) AS value
    FROM package_rows
)
SELECT dimension, value, count(DISTINCT uuid) AS servers, count(*) FILTER (listed) AS package_rows,
       count(DISTINCT package) AS package_names
FROM facets WHERE listed OR dimension <> 'arch' GROUP BY ALL
UNION ALL
SELECT 'total', NULL, count(DISTINCT uuid), count(*) FILTER (listed), count(DISTINCT package) FROM package_rows
