WITH rolling AS (
    SELECT
        id, timestamp, quota,
        sum(bytes) OVER (
            PARTITION BY id ORDER BY epoch_us(timestamp)
            RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
        ) AS usage
    FROM telemetry_archive JOIN user_quotas USING (id)
    WHERE timestamp IS NOT NULL AND bytes IS NOT NULL
)
SELECT
    id, (timestamp AT TIME ZONE 'UTC')::DATE AS usage_date, quota,
    min(timestamp) AS first_exceeded_at, max(usage)::BIGINT AS peak_usage
FROM rolling
WHERE usage > quota
GROUP BY ALL
