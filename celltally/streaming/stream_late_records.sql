WITH known AS (
    SELECT *, (arrived_at AT TIME ZONE 'UTC')::DATE AS delivery
    FROM parsed_messages
    WHERE timestamp IS NOT NULL AND id IN (SELECT id FROM user_metadata)
), marks AS (
    SELECT
        delivery,
        (SELECT max(timestamp) FROM known k WHERE k.delivery < d.delivery) - INTERVAL 1 MINUTE
            AS watermark
    FROM (SELECT DISTINCT delivery FROM known) d
)
SELECT msg_partition, msg_offset, timestamp, id, antenna_id, bytes, app, watermark
FROM known JOIN marks USING (delivery)
WHERE time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE <= watermark
