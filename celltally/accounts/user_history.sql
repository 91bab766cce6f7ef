WITH states AS (
    SELECT id, name, email, quota, NULL::TIMESTAMPTZ AS valid_from, true AS is_present
    FROM first_users
    UNION ALL
    SELECT id, name, email, quota, changed_at, op <> 'delete'
    FROM user_changes
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), transitions AS (
    SELECT *
    FROM states
    QUALIFY (is_present, name, email, quota) IS DISTINCT FROM
        lag((is_present, name, email, quota)) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT
    id, name, email, quota, valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM transitions
QUALIFY is_present
