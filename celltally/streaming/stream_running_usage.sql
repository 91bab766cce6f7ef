SELECT
    id, date_trunc('month', timestamp AT TIME ZONE 'UTC')::DATE AS month_start,
    count(*) AS records, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    max(timestamp) AS last_seen,
    first(antenna_id ORDER BY timestamp DESC, antenna_id DESC NULLS LAST) AS last_antenna_id
FROM parsed_messages
WHERE id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
