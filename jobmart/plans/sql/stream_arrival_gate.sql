WITH fresh AS (
    SELECT regexp_extract(path, '^/landing/([^/]+)/', 1) AS zone,
           CAST(timezone('UTC', modification_time) AS DATE) AS run_date, count(*) AS n
    FROM landed_files
    WHERE NOT (regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\' OR regexp_extract(path, '[^/]*$') LIKE '.%')
    GROUP BY ALL)
SELECT zone, run_date, n AS fresh_files, CASE WHEN n = 9 THEN 'OK' ELSE 'Terminate' END AS verdict
FROM fresh
