-- The latest fetch of each merge request, with plain usernames and the dates its times start with.
WITH dated AS (
    SELECT *, list_transform([created_at, merged_at, updated_at], lambda t:
        CASE WHEN regexp_matches(t, '^\d{4}-\d\d-\d\d') AND t >= '0001' THEN try_cast(left(t, 10) AS DATE) END) AS dates
    FROM merge_requests
    QUALIFY row_number() OVER (PARTITION BY project_id, iid ORDER BY fetched_at DESC) = 1
)
SELECT project_id, iid, timezone('UTC', fetched_at) AS fetched_at, title, state, author.username AS author,
       created_at, merged_at, merged_by.username AS merged_by, web_url,
       dates[1] AS created_on, dates[2] AS merged_on, dates[3] AS updated_on,
       coalesce(strftime(dates[1], '%Y-%m'), '(no date)') AS created_month
FROM dated
