WITH known AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, arrived_at) AS arrival
    FROM parsed_messages
    WHERE timestamp IS NOT NULL AND id IN (SELECT id FROM user_metadata)
), fronts AS (
    SELECT
        arrival,
        max(max(timestamp)) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS front
    FROM known
    GROUP BY arrival
)
SELECT
    delay_minutes,
    (SELECT count(*) FROM known) AS records,
    count(timestamp) AS lost_records,
    coalesce(sum(bytes), 0)::BIGINT AS lost_bytes
FROM (VALUES (0), (1), (5), (15), (60), (360), (1440)) allowances(delay_minutes)
LEFT JOIN (FROM known JOIN fronts USING (arrival))
    ON time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE
        <= front - to_minutes(delay_minutes)
GROUP BY delay_minutes
