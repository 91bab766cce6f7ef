WITH RECURSIVE links AS (
    SELECT a, b
    FROM (
        SELECT id, from_antenna AS a, to_antenna AS b FROM handover_events
        UNION
        SELECT id, to_antenna, from_antenna FROM handover_events
    )
    GROUP BY a, b
    HAVING count(*) >= 2
), reachable(antenna_id, other) AS (
    SELECT DISTINCT antenna_id, antenna_id
    FROM telemetry_archive
    WHERE id IS NOT NULL AND timestamp IS NOT NULL AND antenna_id IS NOT NULL
    UNION
    SELECT antenna_id, b FROM reachable JOIN links ON other = a
)
SELECT antenna_id, min(other) AS component, count(*) AS component_size
FROM reachable
GROUP BY antenna_id
