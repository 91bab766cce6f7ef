WITH hours AS (
    SELECT id, time_bucket(INTERVAL 1 HOUR, timestamp) AS timestamp, sum(bytes)::BIGINT AS usage
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
), states AS (
    SELECT id, email, quota, op, changed_at, change_id FROM user_changes
    UNION ALL
    SELECT id, email, quota, 'upsert', TIMESTAMPTZ '-infinity', 0 FROM first_users
)
SELECT h.id, timestamp, email, usage, quota
FROM hours h JOIN states s ON h.id = s.id AND changed_at <= timestamp
QUALIFY row_number() OVER (PARTITION BY h.id, timestamp ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'delete' AND usage > quota
