SELECT server_id, package_version_id, hostname, server_group, owner, lifecycle_status, inventory_status,
       package, version, release, arch, install_time
FROM {{stored_links}} JOIN db_servers USING (server_id)
