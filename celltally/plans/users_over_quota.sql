SELECT email, sum(bytes)::BIGINT AS usage, quota, hour_start AS timestamp
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start FROM telemetry_archive)
JOIN user_metadata USING (id)
WHERE hour_start IS NOT NULL
GROUP BY id, email, quota, hour_start
HAVING sum(bytes) > quota
