WITH totals AS (
    SELECT id, sum(bytes)::BIGINT AS total_bytes
    FROM telemetry_archive
    WHERE id IS NOT NULL AND bytes > 0
    GROUP BY id
)
SELECT
    id, total_bytes,
    row_number() OVER ranking AS place,
    ceil(100 * row_number() OVER ranking / count(*) OVER ())::INT AS percentile,
    sum(total_bytes) OVER ranking / sum(total_bytes) OVER () AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY total_bytes DESC, id)
