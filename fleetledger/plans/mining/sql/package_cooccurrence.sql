WITH held AS (
    SELECT uuid, package, count(*) OVER (PARTITION BY package) AS holders FROM {{holdings}}
)
SELECT a.package AS package_a, b.package AS package_b, count(*) AS servers_both, a.holders AS servers_a,
       b.holders AS servers_b, count(*) * (SELECT count(*) FROM {{fleet}}) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.uuid = b.uuid AND a.package < b.package
GROUP BY a.package, b.package, a.holders, b.holders
HAVING count(*) >= 5
