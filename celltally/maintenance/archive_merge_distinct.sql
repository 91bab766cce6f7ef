WITH missing AS (
    SELECT timestamp, id, antenna_id, bytes, app FROM parsed_messages WHERE timestamp IS NOT NULL
    EXCEPT
    SELECT timestamp, id, antenna_id, bytes, app FROM telemetry_archive
)
SELECT
    timestamp, id, antenna_id, bytes, app,
    year(utc)::INT AS year, month(utc)::INT AS month, day(utc)::INT AS day, hour(utc)::INT AS hour
FROM (SELECT *, timestamp AT TIME ZONE 'UTC' AS utc FROM missing)
