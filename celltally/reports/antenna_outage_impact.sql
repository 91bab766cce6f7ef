WITH heard AS (FROM telemetry_archive WHERE timestamp IS NOT NULL AND antenna_id IS NOT NULL),
outages AS (
    SELECT antenna_id, lag(timestamp) OVER (PARTITION BY antenna_id ORDER BY timestamp) AS silent_since,
        timestamp AS resumed_at
    FROM (SELECT DISTINCT antenna_id, timestamp FROM heard)
    QUALIFY resumed_at > silent_since + INTERVAL 60 MINUTE
),
affected AS (
    SELECT DISTINCT outages.*, id
    FROM outages JOIN heard USING (antenna_id)
    WHERE id IS NOT NULL AND timestamp > silent_since - INTERVAL 24 HOUR AND timestamp <= silent_since
),
displaced AS (
    SELECT a.antenna_id, silent_since, id, bytes, h.antenna_id AS fallback
    FROM affected a JOIN heard h USING (id)
    WHERE timestamp > silent_since AND timestamp < resumed_at
),
fallbacks AS (
    SELECT antenna_id, silent_since, fallback AS fallback_antenna
    FROM displaced
    GROUP BY antenna_id, silent_since, fallback
    QUALIFY 1 = row_number() OVER (
        PARTITION BY antenna_id, silent_since ORDER BY count(DISTINCT id) DESC, fallback)
)
SELECT outages.*, coalesce(users, 0) AS users, coalesce(moved, 0) AS displaced_users,
    coalesce(total, 0)::BIGINT AS displaced_bytes, fallback_antenna
FROM outages
LEFT JOIN (SELECT antenna_id, silent_since, count(*) AS users FROM affected GROUP BY ALL)
    USING (antenna_id, silent_since)
LEFT JOIN (
    SELECT antenna_id, silent_since, count(DISTINCT id) AS moved, sum(bytes) AS total
    FROM displaced GROUP BY ALL
) USING (antenna_id, silent_since)
LEFT JOIN fallbacks USING (antenna_id, silent_since)
