SELECT
    *, (SELECT min(u.id) FROM user_metadata u WHERE lower(trim(u.id, ' ')) = lower(trim(r.id, ' ')))
        AS likely_id
FROM (
    SELECT
        id, count(*) AS records, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
        min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM telemetry_archive ANTI JOIN user_metadata USING (id)
    GROUP BY id
) r
