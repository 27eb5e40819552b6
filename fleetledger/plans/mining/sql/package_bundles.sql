WITH RECURSIVE needed AS (
    SELECT count(*) AS fleet_size, greatest(10, ceil(count(*) / 50)) AS holders FROM {{fleet}}
), held AS MATERIALIZED (
    SELECT uuid, package FROM {{holdings}}
), grown(uuid, packages) AS (
    SELECT uuid, [package] FROM held
    UNION ALL
    SELECT uuid, list_append(packages, package)
    FROM grown JOIN held USING (uuid)
    WHERE package > packages[-1] AND len(packages) < 4
    QUALIFY count(*) OVER (PARTITION BY packages, package) >= (SELECT holders FROM needed)
)
SELECT packages, len(packages)::INT AS size, count(*) AS servers, count(*) / (SELECT fleet_size FROM needed) AS support
FROM grown
WHERE len(packages) > 1
GROUP BY packages
