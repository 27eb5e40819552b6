-- Every merge request in the shape of the monthly report, with approvals.
SELECT project_id, coalesce(path_with_namespace, project_id::VARCHAR) AS project, created_month AS month, iid, title,
       state, coalesce(author, '-') AS author, coalesce(left(created_at, 10), '') AS created_at,
       coalesce(nullif(left(merged_at, 10), ''), '-') AS merged_at, coalesce(merged_by, '-') AS merged_by,
       coalesce(approver_text, 'n/a') AS approved_by, web_url, r.created_at AS created_text, merged_on, updated_on
FROM {{requests}} r
LEFT JOIN {{latest_answers}} USING (project_id, iid)
LEFT JOIN projects USING (project_id)
