SELECT
    (timestamp AT TIME ZONE 'UTC')::DATE AS usage_date,
    count(*) AS records,
    count(*) FILTER (id IS NULL) AS null_ids,
    count(*) FILTER (antenna_id IS NULL) AS null_antennas,
    count(*) FILTER (bytes IS NULL) AS null_bytes,
    count(*) FILTER (app IS NULL) AS null_apps,
    count(*) FILTER (bytes < 0) AS negative_bytes,
    count(*) FILTER (nth > 1) AS repeats,
    coalesce(sum(bytes) FILTER (nth > 1), 0)::BIGINT AS repeated_bytes
FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp, id, antenna_id, bytes, app) AS nth
    FROM telemetry_archive
)
GROUP BY ALL
