WITH joined AS (
    SELECT r.*, u.email FROM telemetry_archive r JOIN user_metadata u USING (id)
    WHERE timestamp IS NOT NULL
)
SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS timestamp, k.id, sum(bytes)::BIGINT AS value, k.type
FROM joined j, LATERAL (VALUES
    ('antenna_total_bytes', j.antenna_id), ('user_total_bytes', j.email), ('app_total_bytes', j.app)
) k(type, id)
GROUP BY ALL
