WITH fetches AS (
    SELECT DISTINCT project_id, iid, timezone('UTC', fetched_at) AS fetched_at, state FROM merge_requests
)
SELECT f.*, answered_at, coalesce(approver_text, 'n/a') AS approved_by
FROM fetches f LEFT JOIN {{answers}} a
  ON a.project_id = f.project_id AND a.iid = f.iid AND answered_at BETWEEN fetched_at
      AND fetched_at + INTERVAL 10 MINUTES
QUALIFY row_number() OVER (PARTITION BY f.project_id, f.iid, fetched_at ORDER BY answered_at) = 1
