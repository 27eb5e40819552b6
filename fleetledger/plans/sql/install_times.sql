-- Every distinct install time text, read both with and without its zone.
WITH texts AS (
    SELECT installtime, count(*) AS entries,
           regexp_extract(installtime, '(?s)^(.*) ([^ ]*)$', ['clock', 'zone']) AS piece
    FROM {{entries}}
    GROUP BY installtime
), parsed AS (
    SELECT installtime, entries,
           CASE lower(piece.zone)
               WHEN 'utc' THEN 0 WHEN 'gmt' THEN 0 WHEN 'cet' THEN 1 WHEN 'bst' THEN 1
               WHEN 'cest' THEN 2 WHEN 'est' THEN -5 WHEN 'edt' THEN -4
           END AS zone_hours,
           CASE WHEN regexp_full_match(piece.clock, '\d\d?/\d\d?/\d\d +\d\d?:\d\d?:\d\d? +[aApP][mM]')
               THEN try_strptime(upper(regexp_replace(piece.clock, ' +', ' ', 'g')), '%m/%d/%y %I:%M:%S %p')
           END AS local_time
    FROM texts
)
SELECT *, local_time - to_hours(zone_hours) AS utc_time,
       CASE WHEN coalesce(installtime, '') = '' THEN 'empty' WHEN local_time IS NULL THEN 'invalid' ELSE 'ok' END
           AS status,
       CASE
           WHEN coalesce(installtime, '') = '' THEN 'empty'
           WHEN NOT contains(installtime, ' ') THEN 'no_zone'
           WHEN zone_hours IS NULL THEN 'unknown_zone'
           WHEN local_time IS NULL THEN 'bad_datetime'
       END AS reason
FROM parsed
