WITH RECURSIVE holdings AS (
    SELECT DISTINCT id, nullif(lower(trim(email, ' ')), '') AS email
    FROM (SELECT id, email FROM user_metadata UNION ALL SELECT id, email FROM user_changes)
    WHERE id IS NOT NULL
), reachable(id, other) AS (
    SELECT DISTINCT id, id FROM holdings
    UNION
    SELECT r.id, b.id
    FROM reachable r JOIN holdings a ON r.other = a.id JOIN holdings b ON a.email = b.email
), traffic AS (
    SELECT id AS other, sum(bytes) AS usage FROM telemetry_archive GROUP BY id
)
SELECT id, min(other) AS group_id, count(*) AS group_size, coalesce(sum(usage), 0)::BIGINT AS group_bytes
FROM reachable LEFT JOIN traffic USING (other)
GROUP BY id
