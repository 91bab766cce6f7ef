SELECT id, name, email, quota
FROM user_changes
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'delete'
UNION ALL
SELECT id, name, email, quota FROM first_users ANTI JOIN user_changes USING (id)
