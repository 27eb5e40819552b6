-- The latest approvals answer for each merge request.
SELECT * FROM {{answers}} QUALIFY row_number() OVER (PARTITION BY project_id, iid ORDER BY answered_at DESC) = 1
