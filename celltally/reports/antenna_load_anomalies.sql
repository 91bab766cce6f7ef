WITH hourly AS (
    SELECT antenna_id, time_bucket(INTERVAL 1 HOUR, timestamp) AS timestamp, sum(bytes)::BIGINT AS value
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL AND antenna_id IS NOT NULL AND bytes > 0
    GROUP BY ALL
), centred AS (
    SELECT *, hour(timestamp AT TIME ZONE 'UTC') AS clock, median(value::DOUBLE) OVER peers AS usual
    FROM hourly
    WINDOW peers AS (PARTITION BY antenna_id, hour(timestamp AT TIME ZONE 'UTC'))
    QUALIFY count(*) OVER peers >= 7
), scaled AS (
    SELECT *, median(abs(value - usual)) OVER (PARTITION BY antenna_id, clock) AS spread FROM centred
)
SELECT antenna_id, timestamp, value, usual, spread, (value - usual) / spread AS score
FROM scaled
WHERE spread > 0 AND abs(value - usual) > 6 * spread
