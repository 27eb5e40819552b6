WITH spans AS (
    SELECT project_id, created_on,
           CASE state WHEN 'merged' THEN coalesce(merged_on, updated_on) WHEN 'closed' THEN updated_on
                ELSE 'infinity'::DATE END AS ended_on
    FROM {{requests}}
), months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(created_on)), max(fetched_at), INTERVAL 1 MONTH)))
               AS month_end
    FROM {{requests}}
)
SELECT project_id, month_end, count(*) AS open_count, count(*) FILTER (month_end - created_on > 30) AS over_30_days,
       max(month_end - created_on)::INT AS oldest_days
FROM spans JOIN months ON created_on <= month_end AND month_end < ended_on
GROUP BY ALL
