WITH cells(table_name, field, required, longest, texts) AS (
    SELECT 'servers', unnest(['server_id', 'hostname', 'inventory_status', 'server_group', 'email', 'owner',
                              'lifecycle_status']),
           unnest([true, true, true]), unnest([NULL, 255, NULL, 100, 255, 100, 20]),
           unnest([list(server_id), list(hostname), list(inventory_status), list(server_group), list(email),
                   list(owner), list(lifecycle_status)])
    FROM db_servers
    UNION ALL SELECT 'packages', unnest(['package_id', 'name']), true, unnest([NULL, 255]),
        unnest([list(package_id::TEXT), list(name)])
    FROM db_packages
    UNION ALL SELECT 'package_versions', unnest(['package_version_id', 'package_id', 'version', 'release', 'arch']),
        true, unnest([NULL, NULL, 100, 100, 50]),
        unnest([list(package_version_id::TEXT), list(package_id::TEXT), list(version), list(release), list(arch)])
    FROM db_package_versions
    UNION ALL SELECT 'server_packages', unnest(['server_id', 'package_version_id']), true, NULL,
        unnest([list(server_id), list(package_version_id::TEXT)])
    FROM db_server_packages
), checks(table_name, rule, broken) AS (
    SELECT table_name, field || ' not null', list_transform(texts, lambda t: t IS NULL) FROM cells WHERE required
    UNION ALL SELECT table_name, field || ' within ' || longest || ' characters',
        list_transform(texts, lambda t: length(t) > longest)
    FROM cells WHERE longest IS NOT NULL
    UNION ALL SELECT 'servers', 'known status', list(inventory_status NOT IN ('ACTIVE', 'MISSING', 'DECOMMISSIONED'))
    FROM db_servers
    UNION ALL SELECT 'servers', 'uuid format',
        list(NOT regexp_full_match(server_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'))
    FROM db_servers
    UNION ALL SELECT 'servers', 'unique server_id', list(n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY server_id) AS n FROM db_servers)
    UNION ALL SELECT 'packages', 'unique package_id', list(n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY package_id) AS n FROM db_packages)
    UNION ALL SELECT 'packages', 'unique name', list(n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY name) AS n FROM db_packages)
    UNION ALL SELECT 'package_versions', 'unique package_version_id', list(n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY package_version_id) AS n FROM db_package_versions)
    UNION ALL SELECT 'package_versions', 'unique package_id, version, release, arch', list(n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY package_id, version, release, arch) AS n FROM db_package_versions)
    UNION ALL SELECT 'server_packages', 'unique server_id, package_version_id', list(n > 1)
    FROM (SELECT count(*) OVER (PARTITION BY server_id, package_version_id) AS n FROM db_server_packages)
    UNION ALL SELECT 'package_versions', 'package_id in packages',
        list(package_id NOT IN (SELECT package_id FROM db_packages))
    FROM db_package_versions
    UNION ALL SELECT 'server_packages', 'server_id in servers',
        list(server_id NOT IN (SELECT server_id FROM db_servers))
    FROM db_server_packages
    UNION ALL SELECT 'server_packages', 'package_version_id in package_versions',
        list(package_version_id NOT IN (SELECT package_version_id FROM db_package_versions))
    FROM db_server_packages
)
SELECT table_name, rule, coalesce(len(broken), 0) AS rows_checked,
       coalesce(len(list_filter(broken, lambda b: b)), 0) AS violations
FROM checks
