SELECT position, identifier, status, project,
       CASE WHEN status = 'ok' THEN count(iid) END AS total,
       CASE WHEN status = 'ok' THEN count(iid) FILTER (state = 'merged') END AS merged,
       CASE WHEN status = 'ok' THEN count(DISTINCT created_month) END AS months
FROM {{resolved_projects}} LEFT JOIN {{requests}} USING (project_id)
GROUP BY position, identifier, status, project
