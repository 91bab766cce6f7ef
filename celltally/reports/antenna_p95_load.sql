WITH loads AS (
    SELECT antenna_id, time_bucket(INTERVAL 5 MINUTE, timestamp) AS start, sum(bytes)::BIGINT AS load
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL AND antenna_id IS NOT NULL AND bytes > 0
    GROUP BY ALL
), period AS (
    SELECT (epoch_ms(max(start)) - epoch_ms(min(start))) // 300000 + 1 AS windows FROM loads
), sorted AS (
    SELECT
        antenna_id, (SELECT windows FROM period) AS n, count(*) AS active_windows,
        list_sort(list_resize(list(load), (SELECT windows FROM period), 0)) AS ascending
    FROM loads
    GROUP BY antenna_id
)
SELECT
    antenna_id, n AS windows, active_windows,
    ascending[(95 * n + 99) // 100] AS p95_bytes,
    ascending[(99 * n + 99) // 100] AS p99_bytes,
    ascending[n] AS peak_bytes
FROM sorted
