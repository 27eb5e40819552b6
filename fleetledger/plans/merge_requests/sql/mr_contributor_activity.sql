WITH involved AS (
    SELECT *, unnest(list_distinct([author, merged_by] || coalesce(approvers, []))) AS username
    FROM {{requests}} LEFT JOIN {{latest_answers}} USING (project_id, iid)
)
SELECT username, created_month AS month, count(*) FILTER (username = author) AS authored,
       count(*) FILTER (username = merged_by) AS merged,
       count(*) FILTER (list_contains(approvers, username)) AS approved,
       count(DISTINCT project_id) AS projects
FROM involved
GROUP BY ALL
