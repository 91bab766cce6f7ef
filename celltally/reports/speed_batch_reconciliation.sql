WITH joined AS (
    SELECT
        m.*,
        time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE AS window_end,
        (arrived_at AT TIME ZONE 'UTC')::DATE AS delivery
    FROM parsed_messages m JOIN user_metadata USING (id)
    WHERE timestamp IS NOT NULL
), marks AS (
    SELECT delivery, max(timestamp) - INTERVAL 1 MINUTE AS watermark FROM joined GROUP BY delivery
), judged AS (
    SELECT
        *,
        window_end <= (SELECT max(watermark) FROM marks) AND NOT EXISTS (
            FROM marks m WHERE m.delivery < r.delivery AND window_end <= m.watermark
        ) AS is_served
    FROM joined r
)
SELECT
    time_bucket(INTERVAL 1 HOUR, timestamp) AS timestamp, antenna_id,
    coalesce(sum(bytes) FILTER (is_served), 0)::BIGINT AS speed_value,
    coalesce(sum(bytes), 0)::BIGINT AS batch_value,
    batch_value - speed_value AS difference
FROM judged
GROUP BY 1, 2
HAVING batch_value <> speed_value
