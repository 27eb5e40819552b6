SELECT project_id, created_month AS month, state, count(*) AS mr_count FROM {{requests}} GROUP BY ALL
