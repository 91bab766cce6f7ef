WITH per_user AS (
    SELECT
        id,
        count(*) AS user_rows,
        count(DISTINCT (name, email, quota)) AS variants,
        bool_or(EXISTS (FROM user_metadata o WHERE o.email = u.email AND o.id <> u.id))
            AS shares_email,
        bool_or(quota IS NULL) AS lacks_quota
    FROM user_metadata u
    WHERE id IS NOT NULL
    GROUP BY id
), traffic AS (
    SELECT id, sum(bytes) AS usage FROM telemetry_archive WHERE timestamp IS NOT NULL GROUP BY id
)
SELECT p.*, ((user_rows - 1) * coalesce(usage, 0))::BIGINT AS overcounted_bytes
FROM per_user p LEFT JOIN traffic USING (id)
WHERE user_rows > 1 OR shares_email OR lacks_quota
