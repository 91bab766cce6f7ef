WITH heard AS (
    SELECT DISTINCT antenna_id, timestamp
    FROM parsed_messages
    WHERE timestamp IS NOT NULL AND antenna_id IS NOT NULL
)
SELECT
    antenna_id, timestamp AS silent_since,
    lead(timestamp) OVER (PARTITION BY antenna_id ORDER BY timestamp) AS resumed_at
FROM heard
QUALIFY coalesce(resumed_at, max(timestamp) OVER () - INTERVAL 1 MINUTE)
    > timestamp + INTERVAL 60 MINUTE
