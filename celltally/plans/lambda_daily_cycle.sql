WITH records AS (
    SELECT *, date_trunc('hour', timestamp) AS start
    FROM (
        SELECT timestamp, id, antenna_id, bytes, app FROM telemetry_archive
        UNION ALL
        SELECT timestamp, id, antenna_id, bytes, app FROM parsed_messages
    )
    WHERE timestamp IS NOT NULL
),
stored AS (
    SELECT start, count(*) AS historical_records,
        count(*) - count(*) FILTER (
            timestamp < (SELECT date_trunc('day', max(arrived_at)) FROM device_messages)
        ) AS raw_records
    FROM records
    GROUP BY start
),
joined AS (FROM records JOIN user_metadata USING (id)),
totals AS (
    SELECT start, sum(bytes)::BIGINT AS total,
        count(DISTINCT [antenna_id]) + count(DISTINCT [email]) + count(DISTINCT [app]) AS total_rows
    FROM joined
    GROUP BY start
),
breaches AS (
    SELECT start, count(*) AS alerts
    FROM (SELECT start FROM joined GROUP BY start, id, email, quota HAVING sum(bytes) > quota)
    GROUP BY start
)
SELECT start AS timestamp, historical_records, raw_records, coalesce(total_rows, 0) AS total_rows,
    coalesce(total, 0) AS antenna_bytes, coalesce(total, 0) AS user_bytes,
    coalesce(total, 0) AS app_bytes, coalesce(alerts, 0) AS alerts
FROM stored LEFT JOIN totals USING (start) LEFT JOIN breaches USING (start)
