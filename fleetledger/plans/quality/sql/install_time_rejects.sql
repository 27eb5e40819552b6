SELECT run_id, reason, reason IN ('unknown_zone', 'bad_datetime') AS warned, count(*) AS entries,
       count(DISTINCT uuid) AS servers, list(coalesce(installtime, '') ORDER BY record_id, position)[:5] AS first_texts
FROM {{timed_entries}}
WHERE reason IS NOT NULL
GROUP BY run_id, reason
