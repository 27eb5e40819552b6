-- The rows of mr_table_sync, less the time of the load.
SELECT path_with_namespace AS project, r.iid, created_month AS month, title, state, nullif(author, '-') AS author,
       created_on AS created_at, merged_on AS merged_at, nullif(merged_by, '-') AS merged_by,
       nullif(coalesce(approver_text, 'n/a'), '-') AS approved_by, web_url
FROM {{requests}} r
JOIN projects USING (project_id)
LEFT JOIN {{answers}} a ON a.project_id = r.project_id AND a.iid = r.iid AND answered_at::DATE <= fetched_at::DATE
QUALIFY row_number() OVER (
    PARTITION BY path_with_namespace, r.iid ORDER BY fetched_at DESC, r.project_id DESC, answered_at DESC
) = 1
