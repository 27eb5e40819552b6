-- The weighted edges on which people are ranked, each with the total weight that leaves its author.
SELECT author, approver, count(*) AS weight, sum(count(*)) OVER (PARTITION BY author) AS total
FROM (
    SELECT author, unnest(list_distinct(approvers)) AS approver
    FROM {{requests}} JOIN {{latest_answers}} USING (project_id, iid)
)
WHERE author <> approver
GROUP BY author, approver
