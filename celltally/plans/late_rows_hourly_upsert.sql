WITH records AS (
    SELECT timestamp, id, antenna_id, bytes, app, false AS is_new FROM telemetry_archive
    UNION ALL
    SELECT timestamp, id, antenna_id, bytes, app, true FROM parsed_messages
), joined AS (
    SELECT r.*, u.email FROM records r JOIN user_metadata u USING (id) WHERE timestamp IS NOT NULL
)
SELECT
    time_bucket(INTERVAL 1 HOUR, timestamp) AS timestamp, k.id, sum(bytes)::BIGINT AS value, k.type,
    (sum(bytes) FILTER (NOT is_new))::BIGINT AS old_value,
    CASE WHEN bool_and(is_new) THEN 'insert' ELSE 'update' END AS action
FROM joined j, LATERAL (VALUES
    ('antenna_total_bytes', j.antenna_id), ('user_total_bytes', j.email), ('app_total_bytes', j.app)
) k(type, id)
GROUP BY 1, k.id, k.type
HAVING bool_or(is_new)
