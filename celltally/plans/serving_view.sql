WITH streamed AS (
    SELECT m.*, u.email FROM parsed_messages m JOIN first_users u USING (id)
), sides AS (
    SELECT antenna_id, email, app, bytes AS batch_bytes, NULL AS speed_bytes
    FROM telemetry_archive JOIN first_users USING (id)
    WHERE timestamp < TIMESTAMPTZ '2022-10-31 00:00:00+00'
    UNION ALL
    SELECT antenna_id, email, app, NULL, bytes
    FROM streamed
    WHERE timestamp >= TIMESTAMPTZ '2022-10-31 00:00:00+00'
        AND time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE
            <= (SELECT max(timestamp) FROM streamed) - INTERVAL 1 MINUTE
)
SELECT
    k.type, k.id,
    coalesce(sum(batch_bytes), 0)::BIGINT AS batch_value,
    coalesce(sum(speed_bytes), 0)::BIGINT AS speed_value,
    batch_value + speed_value AS value
FROM sides j, LATERAL (VALUES
    ('antenna_total_bytes', j.antenna_id), ('user_total_bytes', j.email), ('app_total_bytes', j.app)
) k(type, id)
GROUP BY k.type, k.id
