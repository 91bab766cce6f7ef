SELECT id, app, sum(bytes)::BIGINT AS estimated_bytes, (sum(sum(bytes)) OVER ())::BIGINT AS network_bytes
FROM telemetry_archive
WHERE id IS NOT NULL AND app IS NOT NULL AND bytes > 0
GROUP BY id, app
QUALIFY 1000 * sum(bytes) >= network_bytes
