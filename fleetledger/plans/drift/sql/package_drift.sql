WITH counts AS (
    SELECT package, version, count(*) AS server_count, sum(count(*)) OVER (PARTITION BY package) AS total,
           count(version) OVER (PARTITION BY package)::INT AS total_versions_seen
    FROM (SELECT DISTINCT uuid, package, version, release, arch FROM {{fleet_entries}})
    GROUP BY package, version
)
SELECT package, version, server_count, printf('%.2f', server_count / total * 100)::DOUBLE AS pct_of_package,
       total_versions_seen, CASE WHEN total_versions_seen > 1 THEN 'YES' ELSE 'NO' END AS drift_flag
FROM counts
WHERE package IS NOT NULL AND version IS NOT NULL
