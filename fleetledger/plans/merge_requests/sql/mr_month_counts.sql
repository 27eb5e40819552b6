WITH dated AS (
    SELECT project_id, state, unnest(['created', 'merged', 'updated']) AS group_by,
           unnest([created_on, merged_on, updated_on]) AS day
    FROM {{requests}}
), filtered AS (
    SELECT *, unnest(['all', 'opened', 'closed', 'merged', 'locked']) AS state_filter FROM dated
)
SELECT project_id, group_by, state_filter, coalesce(strftime(day, '%Y-%m'), '(no date)') AS month, count(*) AS mr_count
FROM filtered
WHERE state_filter IN ('all', state) AND (day IS NOT NULL OR group_by <> 'merged')
GROUP BY ALL
