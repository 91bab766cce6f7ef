-- Each user's lowest quota; null if no row has one.
SELECT id, min(quota) AS quota FROM user_metadata WHERE id IS NOT NULL GROUP BY id
