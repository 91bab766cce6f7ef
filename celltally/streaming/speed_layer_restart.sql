WITH joined AS (
    SELECT
        m.*,
        time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
        (arrived_at AT TIME ZONE 'UTC')::DATE AS delivery
    FROM parsed_messages m JOIN user_metadata USING (id)
), marks AS (
    SELECT delivery, max(timestamp) - INTERVAL 1 MINUTE AS watermark FROM joined GROUP BY delivery
), counted AS (
    SELECT *
    FROM joined r
    WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(watermark) FROM marks)
        AND NOT EXISTS (
            FROM marks m
            WHERE m.delivery < r.delivery AND window_start + INTERVAL 5 MINUTE <= m.watermark
        )
)
SELECT window_start AS timestamp, k.id, sum(bytes)::BIGINT AS value, k.type
FROM counted j, LATERAL (VALUES
    ('antenna_total_bytes', j.antenna_id), ('user_total_bytes', j.id), ('app_total_bytes', j.app)
) k(type, id)
GROUP BY ALL
