SELECT
    msg_partition, msg_offset,
    CASE
        WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_payload'
        WHEN doc IS NULL THEN 'not_an_object'
        WHEN timestamp IS NULL THEN 'bad_timestamp'
        WHEN id IS NULL THEN 'bad_id'
        WHEN antenna_id IS NULL THEN 'bad_antenna_id'
        WHEN bytes IS NULL THEN 'bad_bytes'
        WHEN app IS NULL THEN 'bad_app'
    END AS reason,
    value
FROM parsed_messages
WHERE reason IS NOT NULL
