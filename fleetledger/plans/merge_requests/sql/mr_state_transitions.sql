WITH steps AS (
    SELECT *, lag(state) OVER in_order AS from_state, lag(fetched_at) OVER in_order AS previous_fetched_at
    FROM (SELECT DISTINCT project_id, iid, timezone('UTC', fetched_at) AS fetched_at, state FROM merge_requests)
    WINDOW in_order AS (PARTITION BY project_id, iid ORDER BY fetched_at)
)
SELECT project_id, iid, row_number() OVER (PARTITION BY project_id, iid ORDER BY fetched_at)::INT AS change_no,
       from_state, state AS to_state, previous_fetched_at, fetched_at,
       coalesce(from_state = 'closed' AND state = 'opened', false) AS reopened
FROM steps
WHERE previous_fetched_at IS NOT NULL AND state IS DISTINCT FROM from_state
