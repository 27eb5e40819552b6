SELECT project_id, iid, coalesce(path_with_namespace, project_id::VARCHAR) AS project, fetched_at,
       created_month AS month,
       title, state, author, created_on AS created_at, merged_on AS merged_at, merged_by
FROM {{requests}} LEFT JOIN projects USING (project_id)
