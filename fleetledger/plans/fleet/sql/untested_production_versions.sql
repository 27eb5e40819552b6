WITH listed AS (
    SELECT uuid, owner, package, version, lower(trim(sl, ' ')) AS stage
    FROM {{fleet_entries}}
    WHERE owner IS NOT NULL AND package IS NOT NULL AND version IS NOT NULL
), staged AS (
    SELECT DISTINCT owner, package, version FROM listed WHERE stage IN ('test', 'acc', 'dev')
)
SELECT owner, package, version, count(DISTINCT uuid) AS prod_servers,
       (SELECT count(*) FROM staged s WHERE s.owner = listed.owner AND s.package = listed.package) AS staged_versions
FROM listed ANTI JOIN staged USING (owner, package, version)
WHERE stage = 'prod'
GROUP BY owner, package, version
