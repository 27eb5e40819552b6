SELECT project_id, iid, strftime(updated_on, '%Y-%m') AS month,
       count(*) OVER (PARTITION BY project_id, strftime(updated_on, '%Y-%m')) AS month_total, state, title, author,
       CASE WHEN state = 'merged' THEN merged_at END AS merged_at,
       CASE WHEN state = 'merged' THEN merged_by END AS merged_by,
       CASE WHEN state = 'merged' THEN approved_by END AS approved_by
FROM {{report_rows}}
WHERE updated_on >= DATE '2026-01-01'
