SELECT
    (timestamp AT TIME ZONE 'UTC')::DATE AS usage_date, antenna_id, app,
    CASE WHEN timestamp < TIMESTAMPTZ '2022-10-17 00:00:00+00' THEN 'rollup' ELSE 'raw' END AS store,
    count(*) AS records, coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM telemetry_archive
GROUP BY ALL
