SELECT * EXCLUDE (created_text, merged_on, updated_on) REPLACE (strftime(merged_on, '%Y-%m') AS month)
FROM {{report_rows}}
WHERE year(merged_on) = 2025
