SELECT
    from_antenna, to_antenna, count(*) AS handovers, count(DISTINCT id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_antenna) AS share
FROM handover_events
GROUP BY from_antenna, to_antenna
