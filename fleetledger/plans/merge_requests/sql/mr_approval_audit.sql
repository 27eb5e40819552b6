SELECT project_id, iid, author, merged_by,
       len(list_filter(list_distinct(approvers), lambda u: u IS DISTINCT FROM author))::INT AS other_approvers,
       CASE WHEN approvers IS NULL THEN 'unknown' WHEN len(approvers) = 0 THEN 'unapproved'
            WHEN other_approvers = 0 THEN 'self_approved' ELSE 'approved' END AS verdict,
       coalesce(author = merged_by, false) AS self_merged
FROM {{requests}} LEFT JOIN {{latest_answers}} USING (project_id, iid)
WHERE state = 'merged'
