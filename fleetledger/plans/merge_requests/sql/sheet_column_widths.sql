WITH cells AS (
    SELECT project_id,
           unnest(['Month', 'iid', 'title', 'state', 'author', 'created_at', 'merged_at', 'merged_by', 'approved_by',
                   'web_url']) AS header,
           unnest([month, iid::VARCHAR, title, state, author, created_at, merged_at, merged_by, approved_by, web_url])
               AS cell
    FROM {{report_rows}}
)
SELECT project_id, header, greatest(length(header), max(length(cell)))::INT AS longest,
       least(greatest(longest + 2, 10), 60) AS width
FROM cells
GROUP BY project_id, header
