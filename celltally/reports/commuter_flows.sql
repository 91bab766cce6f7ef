WITH visits AS (
    SELECT DISTINCT id, antenna_id, date_trunc('hour', timestamp) AS start,
        CASE
            WHEN hour(timestamp) >= 19 OR hour(timestamp) <= 6 THEN 'home'
            WHEN hour(timestamp) BETWEEN 9 AND 16 AND isodow(timestamp) <= 5 THEN 'work'
        END AS kind
    FROM telemetry_archive
    WHERE timestamp IS NOT NULL AND id IS NOT NULL AND antenna_id IS NOT NULL
),
places AS (
    SELECT id, kind, antenna_id
    FROM visits
    GROUP BY id, kind, antenna_id
    QUALIFY row_number() OVER (PARTITION BY id, kind ORDER BY count(*) DESC, antenna_id) = 1
)
SELECT h.antenna_id AS home_antenna, w.antenna_id AS work_antenna, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY h.antenna_id) AS share
FROM places h JOIN places w USING (id)
WHERE h.kind = 'home' AND w.kind = 'work'
GROUP BY h.antenna_id, w.antenna_id
