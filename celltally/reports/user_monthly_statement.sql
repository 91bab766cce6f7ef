WITH dated AS (
    SELECT *, (timestamp AT TIME ZONE 'UTC')::DATE AS date, date_trunc('month', date)::DATE AS month_start
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL
), hours AS (
    SELECT id, month_start, date, sum(bytes) AS usage
    FROM dated
    WHERE bytes IS NOT NULL
    GROUP BY id, month_start, date, time_bucket(INTERVAL 1 HOUR, timestamp)
), top_apps AS (
    SELECT id, month_start, app AS top_app
    FROM dated
    WHERE bytes IS NOT NULL AND app IS NOT NULL
    GROUP BY id, month_start, app
    QUALIFY row_number() OVER (PARTITION BY id, month_start ORDER BY sum(bytes) DESC, app) = 1
)
SELECT
    id, month_start, quota,
    coalesce(sum(usage), 0)::BIGINT AS total_bytes,
    count(DISTINCT date)::INT AS active_days,
    count(*) FILTER (usage > quota) AS breach_hours,
    coalesce(sum(usage - quota) FILTER (usage > quota), 0)::BIGINT AS excess_bytes,
    top_app
FROM (SELECT *, unnest((SELECT list(DISTINCT month_start) FROM dated)) AS month_start FROM user_quotas)
LEFT JOIN hours USING (id, month_start)
LEFT JOIN top_apps USING (id, month_start)
GROUP BY id, month_start, quota, top_app
