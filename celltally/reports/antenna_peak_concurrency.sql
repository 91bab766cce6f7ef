WITH seen AS (
    SELECT DISTINCT antenna_id, id, timestamp, floor(epoch(timestamp) / 300) AS period
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL AND id IS NOT NULL AND antenna_id IS NOT NULL
), instants AS (
    SELECT now.antenna_id, now.timestamp, count(DISTINCT past.id) AS attached
    FROM seen now
    JOIN (SELECT *, unnest([period, period + 1]) AS reach FROM seen) past
        ON past.antenna_id = now.antenna_id AND past.reach = now.period
        AND now.timestamp >= past.timestamp AND now.timestamp < past.timestamp + INTERVAL 5 MINUTE
    GROUP BY ALL
)
SELECT
    antenna_id,
    max(attached) AS peak_users,
    first(timestamp ORDER BY attached DESC, timestamp) AS peak_at,
    (SELECT count(DISTINCT id) FROM seen s WHERE s.antenna_id = i.antenna_id) AS users
FROM instants i
GROUP BY antenna_id
