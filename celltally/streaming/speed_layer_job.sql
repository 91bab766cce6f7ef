WITH joined AS (
    SELECT m.*, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start
    FROM parsed_messages m JOIN user_metadata USING (id)
)
SELECT window_start AS timestamp, k.id, sum(bytes)::BIGINT AS value, k.type
FROM joined j, LATERAL (VALUES
    ('antenna_total_bytes', j.antenna_id), ('user_total_bytes', j.id), ('app_total_bytes', j.app)
) k(type, id)
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(timestamp) FROM joined) - INTERVAL 1 MINUTE
GROUP BY ALL
