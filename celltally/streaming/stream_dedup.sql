SELECT DISTINCT timestamp, id, antenna_id, bytes, app
FROM parsed_messages
WHERE timestamp IS NOT NULL
