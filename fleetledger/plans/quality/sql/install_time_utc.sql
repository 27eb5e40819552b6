SELECT installtime, entries, utc_time, reason FROM {{install_times}}
