SELECT feed, date_trunc('hour', timezone('UTC', received_at)) AS hour, count(*) AS files,
       count(*) FILTER (objects IS NULL) AS malformed, coalesce(sum(len(objects)), 0)::BIGINT AS objects
FROM {{files}} JOIN landed_files USING (file_id, feed)
GROUP BY feed, hour
