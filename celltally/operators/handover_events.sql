-- Two consecutive sightings of a user at different antennas, at most five minutes apart.
SELECT id, lag(antenna_id) OVER visits AS from_antenna, antenna_id AS to_antenna
FROM (
    SELECT DISTINCT id, timestamp, antenna_id
    FROM telemetry_archive
    WHERE id IS NOT NULL AND timestamp IS NOT NULL AND antenna_id IS NOT NULL
)
WINDOW visits AS (PARTITION BY id ORDER BY timestamp, antenna_id)
QUALIFY from_antenna <> to_antenna AND timestamp <= lag(timestamp) OVER visits + INTERVAL 5 MINUTE
