WITH weekly AS (
    SELECT app, date_trunc('week', timestamp AT TIME ZONE 'UTC')::DATE AS week_start, sum(bytes) AS total
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL AND app IS NOT NULL AND bytes > 0
    GROUP BY ALL
), calendar AS (
    SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) AS weeks FROM weekly
), filled AS (
    SELECT app, week_start, coalesce(total, 0)::BIGINT AS total_bytes
    FROM (SELECT DISTINCT app, unnest((SELECT weeks FROM calendar))::DATE AS week_start FROM weekly)
    LEFT JOIN weekly USING (app, week_start)
)
SELECT
    app, week_start, total_bytes,
    total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY week_start), 0) AS share,
    lag(total_bytes) OVER (PARTITION BY app ORDER BY week_start) AS previous_bytes,
    (total_bytes - previous_bytes) / nullif(previous_bytes, 0) AS growth
FROM filled
