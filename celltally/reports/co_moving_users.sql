WITH presences AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS total
    FROM (
        SELECT DISTINCT id, antenna_id, time_bucket(INTERVAL 5 MINUTE, timestamp) AS start
        FROM telemetry_archive
        WHERE timestamp IS NOT NULL AND id IS NOT NULL AND antenna_id IS NOT NULL
    )
)
SELECT a.id AS id_a, b.id AS id_b, count(*) AS meetings, count(DISTINCT antenna_id) AS antennas,
    count(DISTINCT start::DATE) AS days, meetings / (a.total + b.total - meetings) AS overlap
FROM presences a JOIN presences b USING (antenna_id, start)
WHERE a.id < b.id
GROUP BY a.id, b.id, a.total, b.total
HAVING antennas >= 2 AND days >= 2
