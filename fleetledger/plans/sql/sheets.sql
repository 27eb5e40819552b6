-- Sheet names, handed out to the readable projects one after another.
WITH RECURSIVE wishes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY position) AS turn,
           left(coalesce(nullif(regexp_replace(regexp_replace(project, '[\[\]:*?/\\]', '_', 'g'),
                '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), ''), 'project'), 31) AS wish
    FROM {{resolved_projects}} WHERE status = 'ok'
), named(turn, sheet, taken) AS (
    SELECT 0::BIGINT, '', []::VARCHAR[]
    UNION ALL
    SELECT w.turn,
           list_filter(
               [wish] || list_transform(range(1, w.turn), lambda n: left(wish, 30 - length(n::VARCHAR)) || '_' || n),
               lambda candidate: lower(candidate) <> lower(sheet) AND NOT list_contains(taken, lower(candidate))
           )[1],
           list_append(taken, lower(sheet))
    FROM named JOIN wishes w ON w.turn = named.turn + 1
)
SELECT position, project_id, project, sheet FROM wishes JOIN named USING (turn)
