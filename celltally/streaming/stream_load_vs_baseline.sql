WITH archived AS (
    SELECT antenna_id, bytes, timestamp AT TIME ZONE 'UTC' AS utc
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL AND antenna_id IS NOT NULL AND bytes > 0
), baselines AS (
    SELECT
        antenna_id, hour(utc) AS clock,
        sum(bytes) / (SELECT count(DISTINCT utc::DATE) FROM archived) AS baseline
    FROM archived
    GROUP BY antenna_id, clock
), streamed AS (
    SELECT
        *, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start,
        hour(timestamp AT TIME ZONE 'UTC') AS clock
    FROM parsed_messages
    WHERE timestamp IS NOT NULL AND antenna_id IS NOT NULL AND bytes > 0
)
SELECT
    antenna_id, hour_start AS timestamp, sum(bytes)::BIGINT AS value, baseline,
    sum(bytes) / baseline AS ratio
FROM streamed JOIN baselines USING (antenna_id, clock)
WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(timestamp) FROM streamed) - INTERVAL 1 MINUTE
GROUP BY antenna_id, hour_start, baseline
HAVING sum(bytes) > 3 * baseline
