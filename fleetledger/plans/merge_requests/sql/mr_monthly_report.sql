SELECT * EXCLUDE (created_text, merged_on, updated_on) FROM {{report_rows}}
