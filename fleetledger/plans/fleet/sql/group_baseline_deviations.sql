WITH sizes AS (
    SELECT server_group, count(*) AS group_servers FROM {{fleet}} GROUP BY ALL HAVING count(*) >= 5
), counts AS (
    SELECT server_group, package, count(*) AS holders FROM {{holdings}} GROUP BY ALL
), held AS (
    SELECT uuid, package, true AS has_it FROM {{holdings}}
)
SELECT uuid, package, server_group, CASE WHEN has_it THEN 'rare' ELSE 'missing' END AS deviation, holders, group_servers
FROM {{fleet}} JOIN sizes USING (server_group) JOIN counts USING (server_group) LEFT JOIN held USING (uuid, package)
WHERE CASE WHEN has_it THEN holders * 20 <= group_servers ELSE holders * 5 >= group_servers * 4 END
