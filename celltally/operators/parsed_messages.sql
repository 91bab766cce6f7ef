-- Each message with its JSON object as `doc`, and the five typed fields.
SELECT
    msg_partition, msg_offset, arrived_at, value, doc,
    CASE
        WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            AND try_cast(time_text AS BIGINT) BETWEEN -62135596800 AND 253402300799
            THEN to_timestamp(try_cast(time_text AS BIGINT))
        WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?[Z+-]')
            THEN try_cast(time_text AS TIMESTAMPTZ)
    END AS timestamp,
    CASE WHEN json_type(doc, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN json_extract_string(doc, '$.id') END AS id,
    CASE WHEN json_type(doc, '$.antenna_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN json_extract_string(doc, '$.antenna_id') END AS antenna_id,
    CASE WHEN json_type(doc, '$.bytes') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(doc, '$.bytes') AS BIGINT) END AS bytes,
    CASE WHEN json_type(doc, '$.app') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN json_extract_string(doc, '$.app') END AS app
FROM (
    SELECT *, json_extract_string(doc, '$.timestamp') AS time_text
    FROM (
        SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
        FROM (SELECT *, try(decode(value)) AS text FROM device_messages)
    )
)
