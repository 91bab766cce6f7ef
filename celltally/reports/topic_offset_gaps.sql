SELECT
    msg_partition,
    lag(msg_offset) OVER by_offset + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER by_offset - 1 AS missing,
    lag(arrived_at) OVER by_offset AS arrived_before,
    arrived_at AS arrived_after
FROM device_messages
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
