WITH breaches AS (
    SELECT id, (timestamp AT TIME ZONE 'UTC')::DATE AS date, sum(bytes) - quota AS excess
    FROM telemetry_archive JOIN user_quotas USING (id)
    WHERE timestamp IS NOT NULL
    GROUP BY id, quota, date, time_bucket(INTERVAL 1 HOUR, timestamp)
    HAVING sum(bytes) > quota
), runs AS (
    SELECT *, date - (dense_rank() OVER (PARTITION BY id ORDER BY date))::INT AS run FROM breaches
)
SELECT
    id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date)::INT AS days,
    count(*) AS breach_hours, sum(excess)::BIGINT AS excess_bytes
FROM runs
GROUP BY id, run
HAVING count(DISTINCT date) >= 2
