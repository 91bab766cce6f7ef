WITH taken AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start
    FROM parsed_messages
    WHERE timestamp IS NOT NULL AND app IS NOT NULL AND bytes > 0
)
SELECT
    window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY sum(bytes) DESC, app))::INT AS place,
    app, sum(bytes)::BIGINT AS total_bytes,
    sum(bytes) / sum(sum(bytes)) OVER (PARTITION BY window_start) AS share
FROM taken
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(timestamp) FROM taken) - INTERVAL 1 MINUTE
GROUP BY window_start, app
QUALIFY place <= 3
