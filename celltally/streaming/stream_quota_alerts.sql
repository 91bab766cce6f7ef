WITH running AS (
    SELECT
        id, quota, arrived_at, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start,
        sum(bytes) OVER arrival AS usage, row_number() OVER arrival AS nth
    FROM parsed_messages JOIN user_quotas USING (id)
    WHERE timestamp IS NOT NULL AND bytes IS NOT NULL
    WINDOW arrival AS (
        PARTITION BY id, time_bucket(INTERVAL 1 HOUR, timestamp)
        ORDER BY arrived_at, msg_partition, msg_offset
    )
)
SELECT id, hour_start AS timestamp, usage::BIGINT AS usage, quota, arrived_at AS alerted_at
FROM running
WHERE usage > quota
QUALIFY row_number() OVER (PARTITION BY id, hour_start ORDER BY nth) = 1
