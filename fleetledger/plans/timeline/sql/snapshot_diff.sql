WITH seen AS (
    SELECT record_id, count(*) OVER (PARTITION BY uuid) = 1 AS whole_server
    FROM {{sightings}}
    WHERE run_id IN (SELECT DISTINCT run_id FROM server_snapshots ORDER BY run_id DESC LIMIT 2)
)
SELECT uuid, package, version, release, arch,
       CASE WHEN max(run_id) = (SELECT max(run_id) FROM server_snapshots) THEN 'added' ELSE 'removed' END AS change,
       whole_server
FROM {{entries}} JOIN seen USING (record_id)
GROUP BY uuid, package, version, release, arch, whole_server
HAVING count(DISTINCT run_id) = 1
