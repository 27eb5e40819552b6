WITH seen AS (
    SELECT server_group, snapshot_date - max(snapshot_date) OVER () AS day FROM {{daily_sightings}}
), grid AS (
    SELECT server_group, unnest((SELECT list(DISTINCT day) FROM seen)) AS day,
           0 AS servers FROM seen GROUP BY server_group
), counts AS (
    SELECT server_group, day, sum(servers)::BIGINT AS servers
           FROM (FROM grid UNION ALL SELECT *, 1 FROM seen) GROUP BY ALL
), fitted AS (
    SELECT server_group, max_by(servers, day) AS latest_servers,
           CASE WHEN count(*) > 1 THEN regr_slope(servers, day) END AS slope,
           slope * 90 + regr_intercept(servers, day) AS forecast
    FROM counts GROUP BY server_group
)
SELECT server_group, latest_servers, CASE WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END AS servers_per_day,
       CASE WHEN abs(forecast) <= 1e-9 THEN 0 ELSE forecast END AS forecast_servers
FROM fitted
