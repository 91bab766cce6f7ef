WITH seen AS (
    SELECT DISTINCT id, timestamp, antenna_id
    FROM parsed_messages
    WHERE id IS NOT NULL AND timestamp IS NOT NULL AND antenna_id IS NOT NULL
)
SELECT
    id, timestamp AS left_at, antenna_id,
    lead(antenna_id) OVER visits AS via_antenna_id,
    lead(timestamp, 2) OVER visits AS returned_at
FROM seen
WINDOW visits AS (PARTITION BY id ORDER BY timestamp, antenna_id)
QUALIFY via_antenna_id <> antenna_id
    AND lead(antenna_id, 2) OVER visits = antenna_id
    AND returned_at <= timestamp + INTERVAL 2 MINUTE
    AND returned_at < max(timestamp) OVER () - INTERVAL 1 MINUTE
