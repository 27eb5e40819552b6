-- The rows of package_version_dimension_upsert, with null for each id that the job is free to choose.
WITH listed AS (
    SELECT DISTINCT package AS name, version, release, arch
    FROM {{entries}}
    WHERE (package || version || release || arch) IS NOT NULL
), known AS (
    SELECT * EXCLUDE (package_id) FROM db_package_versions JOIN db_packages USING (package_id)
)
SELECT name AS package, version, release, arch, package_id, package_version_id, package_version_id IS NULL AS is_new
FROM known FULL JOIN listed USING (name, version, release, arch) LEFT JOIN db_packages USING (name)
