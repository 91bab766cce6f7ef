WITH joined AS (
    SELECT r.*, u.email FROM telemetry_archive r JOIN user_metadata u USING (id)
    WHERE timestamp IS NOT NULL
), hourly AS (
    SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS timestamp, k.id, sum(bytes)::BIGINT AS value, k.type
    FROM joined j, LATERAL (VALUES
        ('antenna_total_bytes', j.antenna_id), ('user_total_bytes', j.email), ('app_total_bytes', j.app)
    ) k(type, id)
    GROUP BY ALL
)
SELECT
    period, date_trunc(period, timestamp AT TIME ZONE 'UTC')::DATE AS period_start, type, id,
    sum(h.value)::BIGINT AS value,
    max(h.value) AS peak_value,
    first(timestamp ORDER BY h.value DESC, timestamp) FILTER (h.value IS NOT NULL) AS peak_hour
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM hourly) h
GROUP BY ALL
