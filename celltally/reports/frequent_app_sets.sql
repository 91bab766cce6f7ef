WITH RECURSIVE audiences AS (
    SELECT app, list(DISTINCT id) AS ids, (
        SELECT count(DISTINCT id) FROM telemetry_archive WHERE app IS NOT NULL
    ) AS everyone
    FROM telemetry_archive
    WHERE id IS NOT NULL AND app IS NOT NULL
    GROUP BY app
), app_sets(apps, ids, everyone) AS (
    SELECT [app], ids, everyone FROM audiences
    UNION ALL
    SELECT list_append(s.apps, a.app), list_intersect(s.ids, a.ids) AS common, s.everyone
    FROM app_sets s JOIN audiences a ON a.app > s.apps[-1]
    WHERE len(common) >= 3 AND 100 * len(common) >= 2 * s.everyone
)
SELECT apps, len(apps)::INT AS set_size, len(ids) AS users, len(ids) / everyone AS support
FROM app_sets
WHERE len(apps) >= 2
