WITH marked AS (
    SELECT
        *,
        timestamp > lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) + INTERVAL 30 MINUTE
            AS after_pause
    FROM telemetry_archive
    WHERE id IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY timestamp) AS session
    FROM marked
)
SELECT
    id, min(timestamp) AS session_start, max(timestamp) AS session_end,
    count(*) AS records, coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
    count(DISTINCT antenna_id) AS antennas, count(DISTINCT app) AS apps
FROM numbered
GROUP BY id, session
