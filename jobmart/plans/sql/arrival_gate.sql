WITH zones AS (
    SELECT DISTINCT regexp_extract(path, '^/landing/([^/]+)/', 1) AS zone FROM landed_files),
days AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-14', INTERVAL 1 DAY) t(d)),
fresh AS (
    SELECT regexp_extract(path, '^/landing/([^/]+)/', 1) AS zone,
           CAST(timezone('UTC', modification_time) AS DATE) AS run_date, count(*) AS n
    FROM landed_files
    WHERE NOT (regexp_extract(path, '[^/]*$') LIKE '\_%' ESCAPE '\' OR regexp_extract(path, '[^/]*$') LIKE '.%')
    GROUP BY ALL)
SELECT z.zone, d.run_date, coalesce(f.n, 0) AS fresh_files,
       CASE WHEN coalesce(f.n, 0) = 9 THEN 'OK' ELSE 'Terminate' END AS verdict
FROM zones z CROSS JOIN days d
LEFT JOIN fresh f ON f.zone = z.zone AND f.run_date = d.run_date
