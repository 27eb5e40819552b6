-- Every distinct approvals answer, with its usernames as a list and as report text.
WITH named AS (
    SELECT DISTINCT project_id, iid, timezone('UTC', fetched_at) AS answered_at,
           list_filter(list_transform(coalesce(approved_by, []), lambda a: a.user.username), lambda u: u IS NOT NULL)
               AS approvers
    FROM mr_approvals
)
SELECT *, CASE WHEN len(approvers) = 0 THEN '-' ELSE array_to_string(approvers, ', ') END AS approver_text FROM named
