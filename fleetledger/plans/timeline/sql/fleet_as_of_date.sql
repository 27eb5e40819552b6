WITH chosen AS (
    SELECT audit_date, record_id, snapshot_date
    FROM server_snapshots JOIN snapshot_runs USING (run_id)
    JOIN (VALUES (DATE '2025-12-31'), (DATE '2026-02-28'), (DATE '2026-03-26')) audits(audit_date)
      ON snapshot_date <= audit_date
    WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY audit_date, uuid ORDER BY snapshot_date DESC, run_id DESC,
        record_id DESC) = 1
)
SELECT DISTINCT audit_date, uuid, package, version, release, arch, snapshot_date, owner
FROM chosen JOIN {{entries}} USING (record_id)
