-- For each server and published advisory that ever affects it: every sighting, and its lowest affected version.
WITH ranked AS {{version_places}}, seen AS (
    SELECT *, max(snapshot_date) OVER () AS today FROM {{daily_sightings}}
), hits AS (
    SELECT record_id, uuid, advisory_id, arg_min(version, own.place) AS version
    FROM {{entries}} JOIN advisories USING (package) JOIN ranked own ON own.label = version
    LEFT JOIN ranked low ON low.label = first_affected LEFT JOIN ranked high ON high.label = fixed_version
    WHERE coalesce(own.place >= low.place, true) AND coalesce(own.place < high.place, true)
    GROUP BY ALL
)
SELECT uuid, naam, owner, email, sl, snapshot_date, today, advisories.*, version
FROM seen
JOIN (SELECT DISTINCT uuid, advisory_id FROM hits) USING (uuid)
JOIN advisories USING (advisory_id)
LEFT JOIN hits USING (record_id, uuid, advisory_id)
WHERE published <= today
