SELECT row_number() OVER (ORDER BY position, month, created_text NULLS FIRST, iid) AS line, wanted.project, month, iid,
       title, state, author, created_at, merged_at, merged_by, '-' AS approved_by, web_url
FROM {{resolved_projects}} wanted JOIN {{report_rows}} USING (project_id)
WHERE status = 'ok'
