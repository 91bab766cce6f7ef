-- One row per user: the least of the id's rows by email, name and quota.
SELECT id, name, email, quota
FROM user_metadata
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY email NULLS FIRST, name NULLS FIRST, quota NULLS FIRST
) = 1
