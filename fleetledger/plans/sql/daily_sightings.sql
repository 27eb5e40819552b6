-- Each server's last record for each snapshot date.
SELECT *
FROM {{records}} JOIN {{runs}} USING (run_id)
WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, uuid ORDER BY run_id DESC, record_id DESC) = 1
