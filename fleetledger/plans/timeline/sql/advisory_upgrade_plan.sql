WITH ranked AS {{version_places}}, seen AS (
    SELECT record_id, snapshot_date FROM {{daily_sightings}} QUALIFY snapshot_date = max(snapshot_date) OVER ()
), held AS (
    SELECT DISTINCT uuid, package, version, naam, owner FROM {{entries}} SEMI JOIN seen USING (record_id)
), used AS (
    SELECT package, fixed_version, low.place AS low, high.place AS high
    FROM advisories
    LEFT JOIN ranked low ON low.label = first_affected LEFT JOIN ranked high ON high.label = fixed_version
    WHERE published <= (SELECT max(snapshot_date) FROM seen)
), unsafe AS (
    SELECT package, version, place, count(*) AS advisory_count
    FROM (SELECT package, version FROM held UNION SELECT package, fixed_version FROM used)
    JOIN ranked ON label = version JOIN used USING (package)
    WHERE coalesce(place >= low, true) AND coalesce(place < high, true)
    GROUP BY ALL
), safe_fixes AS (
    SELECT * FROM (SELECT package, fixed_version AS version, high FROM used) ANTI JOIN unsafe USING (package, version)
), targets AS (
    SELECT u.package, u.version, advisory_count, arg_min(f.version, high) AS target_version
    FROM unsafe u LEFT JOIN safe_fixes f ON f.package = u.package AND high > place
    GROUP BY ALL
)
SELECT held.*, advisory_count, target_version, if(target_version IS NULL, NULL, (
    SELECT count(*) FROM held other WHERE other.package = targets.package AND other.version = target_version
)) AS servers_on_target
FROM held JOIN targets USING (package, version)
