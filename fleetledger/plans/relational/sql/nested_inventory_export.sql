WITH lists AS (
    SELECT server_id,
           list({'name': package, 'version': version, 'release': release, 'arch': arch, 'installtime': install_time}
                ORDER BY package, version, release, arch, install_time NULLS FIRST) AS packages
    FROM {{stored_links}} GROUP BY server_id
)
SELECT server_id AS uuid, hostname, server_group, owner, email, managed, lifecycle_status,
       coalesce(packages, []) AS packages
FROM db_servers LEFT JOIN lists USING (server_id)
