SELECT record_id, uuid, naam, server_group, email, owner, sl, managed, package_count, snapshot_date
FROM {{records}} JOIN snapshot_runs USING (run_id)
QUALIFY snapshot_date = max(snapshot_date) OVER ()
    AND (uuid IS NULL OR row_number() OVER (PARTITION BY snapshot_date, uuid ORDER BY run_id DESC, record_id DESC) = 1)
