-- The stored links with their builds spelled out.
SELECT server_id, package_version_id, name AS package, version, release, arch,
       timezone('UTC', install_time) AS install_time
FROM db_server_packages JOIN db_package_versions USING (package_version_id) JOIN db_packages USING (package_id)
