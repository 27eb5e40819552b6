-- All the ages, in days, of which approx_install_age_quantiles estimates quantiles.
SELECT run_id, sl, list_sort(list((epoch_us(run_at) - epoch_us(utc_time)) / 86400000000)) AS ages
FROM {{timed_entries}} JOIN {{runs}} USING (run_id)
WHERE utc_time <= run_at
GROUP BY ALL
