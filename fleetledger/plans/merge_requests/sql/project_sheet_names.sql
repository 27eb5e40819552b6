SELECT position, project, sheet FROM {{sheets}}
