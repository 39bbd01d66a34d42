WITH ben_clean AS (
    SELECT job_id, coalesce(inferred, 'N/A') AS inferred, coalesce(type, 'N/A') AS type, delivered_on
    FROM benefit_feed),
ben_daily AS (
    SELECT * FROM ben_clean
    QUALIFY row_number() OVER (PARTITION BY job_id, type, delivered_on ORDER BY inferred DESC) = 1),
ben_first AS (
    SELECT *, first_value(inferred) OVER (PARTITION BY job_id, type ORDER BY delivered_on) AS first_inferred
    FROM ben_daily)
SELECT job_id, any_value(first_inferred) AS inferred, type,
       coalesce(max(CASE WHEN inferred <> first_inferred THEN delivered_on END), min(delivered_on)) AS ingest_date
FROM ben_first GROUP BY job_id, type
