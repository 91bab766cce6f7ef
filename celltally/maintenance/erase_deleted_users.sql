WITH deleted AS (
    SELECT id AS deleted_id
    FROM user_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
        AND op = 'delete'
)
SELECT
    year, month, day, hour,
    count(deleted_id) AS rows_removed,
    count(DISTINCT deleted_id) AS users_removed,
    count(*) - count(deleted_id) AS rows_left
FROM telemetry_archive LEFT JOIN deleted ON id = deleted_id
GROUP BY year, month, day, hour
HAVING rows_removed > 0
