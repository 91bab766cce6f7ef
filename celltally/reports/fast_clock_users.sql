SELECT
    id,
    count(*) AS records,
    count(*) FILTER (is_early) AS early_records,
    max(epoch_us(timestamp) - epoch_us(arrived_at)) / 1e6 AS max_lead_seconds,
    max(arrived_at) FILTER (is_early) AS last_early_arrival
FROM (SELECT *, timestamp > arrived_at + INTERVAL 1 MINUTE AS is_early FROM parsed_messages)
WHERE timestamp IS NOT NULL AND id IN (SELECT id FROM user_metadata)
GROUP BY id
HAVING bool_or(is_early)
