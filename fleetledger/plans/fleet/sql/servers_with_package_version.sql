SELECT uuid, naam, owner, email, sl, count(*)::INT AS matches, list_sort(list_distinct(list(release))) AS releases
FROM {{fleet_entries}}
WHERE package = 'libvexcrypt' AND version = '3.0.9'
GROUP BY ALL
