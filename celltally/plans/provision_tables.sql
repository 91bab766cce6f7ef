SELECT id, name, email, quota FROM first_users
