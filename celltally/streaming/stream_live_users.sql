WITH messages AS (
    SELECT *, (arrived_at AT TIME ZONE 'UTC')::DATE AS delivery FROM parsed_messages
), latest AS (
    SELECT d.delivery, c.*
    FROM (SELECT DISTINCT delivery FROM messages) d
    JOIN user_changes c ON (c.changed_at AT TIME ZONE 'UTC')::DATE < d.delivery
    QUALIFY row_number() OVER (
        PARTITION BY d.delivery, c.id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT msg_partition, msg_offset, timestamp, id, bytes, email, quota
FROM messages JOIN latest USING (delivery, id)
WHERE op <> 'delete'
UNION ALL
SELECT msg_partition, msg_offset, timestamp, id, bytes, email, quota
FROM messages ANTI JOIN latest USING (delivery, id) JOIN user_metadata USING (id)
