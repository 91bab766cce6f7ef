WITH taken AS (
    SELECT id, bytes, antenna_id, app,
        date_trunc('hour', timestamp) AS hour_start, date_trunc('day', timestamp) AS day_start
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL AND id IS NOT NULL
),
l0 AS (SELECT *, count(DISTINCT id) OVER (PARTITION BY hour_start, antenna_id, app) >= 5 AS in0 FROM taken),
l1 AS (SELECT *, count(DISTINCT id) OVER (PARTITION BY hour_start, antenna_id) >= 5 AS in1 FROM l0 WHERE NOT in0),
l2 AS (SELECT *, count(DISTINCT id) OVER (PARTITION BY day_start, antenna_id) >= 5 AS in2 FROM l1 WHERE NOT in1),
l3 AS (SELECT *, count(DISTINCT id) OVER (PARTITION BY day_start) >= 5 AS in3 FROM l2 WHERE NOT in2)
SELECT level, period_start, antenna_id, app, count(DISTINCT id) AS users, count(*) AS records,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM (
    SELECT 0 AS level, hour_start AS period_start, antenna_id, app, id, bytes FROM l0 WHERE in0
    UNION ALL SELECT 1, hour_start, antenna_id, NULL, id, bytes FROM l1 WHERE in1
    UNION ALL SELECT 2, day_start, antenna_id, NULL, id, bytes FROM l2 WHERE in2
    UNION ALL SELECT 3, day_start, NULL, NULL, id, bytes FROM l3 WHERE in3
)
GROUP BY ALL
