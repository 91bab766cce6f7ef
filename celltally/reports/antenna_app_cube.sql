SELECT
    grouping(usage_date, antenna_id, app)::INT AS level, usage_date, antenna_id, app,
    count(*) AS records, coalesce(sum(bytes), 0)::BIGINT AS total_bytes, count(DISTINCT id) AS users
FROM (SELECT *, (timestamp AT TIME ZONE 'UTC')::DATE AS usage_date FROM telemetry_archive)
WHERE timestamp IS NOT NULL
GROUP BY CUBE (usage_date, antenna_id, app)
HAVING count(*) > 0
