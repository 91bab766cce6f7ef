WITH judged AS (
    SELECT *, timestamp IS NOT NULL AND id IS NOT NULL AND antenna_id IS NOT NULL
        AND bytes IS NOT NULL AND app IS NOT NULL AS is_valid
    FROM parsed_messages
),
timed AS (
    SELECT msg_partition, msg_offset, id, antenna_id, app,
        coalesce(timestamp, CASE WHEN doc IS NOT NULL THEN arrived_at END) AS timestamp,
        coalesce(bytes, try_cast(
            regexp_extract(json_extract_string(doc, '$.bytes'), '^(-?\d{1,15})(\.\d+)?$', 1) AS BIGINT
        )) AS bytes
    FROM judged
    WHERE NOT is_valid
),
placed AS (
    SELECT msg_partition, msg_offset, timestamp, id,
        coalesce(antenna_id, (
            SELECT arg_max(v.antenna_id, (v.timestamp, v.antenna_id))
            FROM judged v
            WHERE v.is_valid AND v.id = t.id
                AND v.timestamp BETWEEN t.timestamp - INTERVAL 5 MINUTE AND t.timestamp
        )) AS antenna_id,
        bytes, app
    FROM timed t
)
SELECT *, timestamp IS NOT NULL AND id IS NOT NULL AND antenna_id IS NOT NULL
    AND bytes IS NOT NULL AND app IS NOT NULL AS recovered
FROM placed
