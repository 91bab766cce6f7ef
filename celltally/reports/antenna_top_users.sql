WITH totals AS (
    SELECT antenna_id, (timestamp AT TIME ZONE 'UTC')::DATE AS usage_date, id, sum(bytes) AS total
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL AND id IS NOT NULL AND antenna_id IS NOT NULL AND bytes > 0
    GROUP BY ALL
)
SELECT
    antenna_id, usage_date,
    (row_number() OVER (PARTITION BY antenna_id, usage_date ORDER BY total DESC, id))::INT AS place,
    id, total::BIGINT AS total_bytes,
    total / sum(total) OVER (PARTITION BY antenna_id, usage_date) AS share
FROM totals
QUALIFY place <= 5
