SELECT installtime, status, local_time, CASE WHEN status = 'ok' THEN zone_hours END AS shift_hours
FROM {{install_times}}
