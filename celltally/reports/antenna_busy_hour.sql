WITH loads AS (
    SELECT
        antenna_id, (timestamp AT TIME ZONE 'UTC')::DATE AS usage_date,
        time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start, sum(bytes) AS load
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL AND antenna_id IS NOT NULL AND bytes > 0
    GROUP BY ALL
), candidates AS (
    SELECT
        antenna_id, usage_date, sum(load)::BIGINT AS day_bytes,
        (usage_date + to_minutes(unnest(generate_series(0, 23 * 60, 5)))) AT TIME ZONE 'UTC'
            AS busy_start
    FROM loads
    GROUP BY antenna_id, usage_date
)
SELECT
    antenna_id, usage_date, busy_start, sum(load)::BIGINT AS busy_bytes, day_bytes,
    sum(load) / day_bytes AS share
FROM candidates JOIN loads USING (antenna_id, usage_date)
WHERE window_start >= busy_start AND window_start < busy_start + INTERVAL 1 HOUR
GROUP BY antenna_id, usage_date, busy_start, day_bytes
QUALIFY row_number() OVER (
    PARTITION BY antenna_id, usage_date ORDER BY sum(load) DESC, busy_start
) = 1
