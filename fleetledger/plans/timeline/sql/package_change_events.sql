SELECT * FROM {{change_events}}
