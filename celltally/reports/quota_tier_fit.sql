WITH hours AS (
    SELECT id, quota, sum(bytes)::BIGINT AS usage
    FROM telemetry_archive JOIN user_quotas USING (id)
    WHERE timestamp IS NOT NULL AND bytes IS NOT NULL
    GROUP BY id, quota, time_bucket(INTERVAL 1 HOUR, timestamp)
), needs AS (
    SELECT
        id, count(*) AS active_hours,
        list(usage ORDER BY usage)[(95 * count(*) + 99) // 100] AS p95_usage, quota
    FROM hours
    GROUP BY id, quota
)
SELECT *, (SELECT min(u.quota) FROM user_metadata u WHERE u.quota >= p95_usage) AS suggested_quota
FROM needs
