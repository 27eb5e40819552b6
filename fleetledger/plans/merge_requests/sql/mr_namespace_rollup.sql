WITH levels AS (
    SELECT project_id, segments, unnest(range(1, len(segments)))::INT AS depth
    FROM (SELECT project_id, string_split(path_with_namespace, '/') AS segments FROM projects)
)
SELECT array_to_string(segments[:depth], '/') AS namespace, depth, count(DISTINCT project_id) AS projects,
       count(iid) AS total, count(*) FILTER (state = 'opened') AS opened, count(*) FILTER (state = 'merged') AS merged,
       count(*) FILTER (state = 'closed') AS closed, count(DISTINCT author) AS authors
FROM levels LEFT JOIN {{requests}} USING (project_id)
GROUP BY namespace, depth
