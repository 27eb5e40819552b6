WITH people AS (
    SELECT project_id, username, count(*) AS given,
           sum(count(*)) OVER (PARTITION BY project_id ORDER BY count(*) DESC, username) AS so_far,
           sum(count(*)) OVER (PARTITION BY project_id) AS total
    FROM (SELECT project_id, unnest(list_distinct(approvers)) AS username FROM {{latest_answers}})
    GROUP BY project_id, username
)
SELECT project_id, sum(given)::BIGINT AS approvals, count(*) AS approvers, min_by(username, so_far) AS top_approver,
       max(given) / sum(given) AS top_share, count(*) FILTER (so_far * 5 < total * 4) + 1 AS approvers_for_80
FROM people
GROUP BY project_id
