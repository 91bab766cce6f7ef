SELECT
    change_id, c.id, op, changed_at,
    count(*) AS records, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT change_id, id, op, changed_at FROM user_changes) c
JOIN parsed_messages m
    ON m.id = c.id AND timestamp >= changed_at AND timestamp < changed_at + INTERVAL 1 HOUR
GROUP BY ALL
