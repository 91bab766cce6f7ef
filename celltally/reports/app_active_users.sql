WITH active AS (
    SELECT DISTINCT app, id, (timestamp AT TIME ZONE 'UTC')::DATE AS date
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL AND id IS NOT NULL AND app IS NOT NULL
)
SELECT
    d.app, d.date AS usage_date,
    count(*) FILTER (a.date = d.date) AS daily_users,
    count(DISTINCT id) AS weekly_users,
    daily_users / weekly_users AS stickiness
FROM (SELECT DISTINCT app, date FROM active) d
JOIN active a ON a.app = d.app AND a.date BETWEEN d.date - 6 AND d.date
GROUP BY d.app, d.date
