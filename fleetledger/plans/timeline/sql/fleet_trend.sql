SELECT snapshot_date, server_group, count(*) AS servers, count(*) FILTER (managed) AS managed_servers,
       sum(package_count)::BIGINT AS packages,
       count(*) - lag(count(*)) OVER (PARTITION BY server_group ORDER BY snapshot_date) AS server_change
FROM {{daily_sightings}}
WHERE snapshot_date >= (SELECT max(snapshot_date) - 90 FROM snapshot_runs)
GROUP BY snapshot_date, server_group
