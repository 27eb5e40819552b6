SELECT * FROM {{resolved_projects}}
