WITH joined AS (
    SELECT r.*, u.email, u.quota, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start
    FROM telemetry_archive r JOIN user_metadata u USING (id)
    WHERE year = 2022 AND month = 10 AND day = 23 AND hour = 10 AND timestamp IS NOT NULL
), totals AS (
    SELECT hour_start AS timestamp, k.id, sum(bytes)::BIGINT AS value, k.type
    FROM joined j, LATERAL (VALUES
        ('antenna_total_bytes', j.antenna_id), ('user_total_bytes', j.email), ('app_total_bytes', j.app)
    ) k(type, id)
    GROUP BY ALL
)
SELECT *, NULL::BIGINT AS quota FROM totals
UNION ALL
SELECT hour_start, email, sum(bytes)::BIGINT, 'user_quota_limit', quota
FROM joined
GROUP BY hour_start, id, email, quota
HAVING sum(bytes) > quota
