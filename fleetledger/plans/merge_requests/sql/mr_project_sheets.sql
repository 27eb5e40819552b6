WITH merged AS (
    SELECT * REPLACE (strftime(merged_on, '%Y-%m') AS month)
    FROM {{report_rows}} WHERE state = 'merged' AND merged_on IS NOT NULL
)
SELECT sheet, row_number() OVER (PARTITION BY sheet ORDER BY merged.month, created_text NULLS FIRST, iid) AS row_no,
       coalesce(month, '(no merge requests matched the given filters)') AS month, iid, title, state, author, created_at,
       merged_at, merged_by, approved_by, web_url
FROM {{sheets}} LEFT JOIN merged USING (project_id)
