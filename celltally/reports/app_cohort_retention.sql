WITH active AS (
    SELECT DISTINCT app, id, date_trunc('week', timestamp AT TIME ZONE 'UTC')::DATE AS week
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL AND id IS NOT NULL AND app IS NOT NULL
), members AS (
    SELECT app, id, min(week) AS cohort_week, count(*) OVER (PARTITION BY app, min(week)) AS size
    FROM active
    GROUP BY app, id
)
SELECT
    app, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
    size AS cohort_users, count(*) AS active_users, count(*) / size AS retention
FROM active JOIN members USING (app, id)
GROUP BY app, cohort_week, week, size
