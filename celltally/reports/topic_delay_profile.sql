SELECT
    msg_partition,
    time_bucket(INTERVAL 1 HOUR, arrived_at) AS arrival_hour,
    count(*) AS messages,
    count(*) FILTER (timestamp IS NULL) AS untimed,
    count(*) FILTER (arrived_at > timestamp + INTERVAL 1 MINUTE) AS late,
    count(*) FILTER (timestamp > arrived_at + INTERVAL 1 MINUTE) AS early,
    max(epoch_us(arrived_at) - epoch_us(timestamp)) / 1e6 AS max_delay_seconds
FROM parsed_messages
GROUP BY ALL
