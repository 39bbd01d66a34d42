WITH ben_clean AS (
    SELECT job_id, coalesce(inferred, 'N/A') AS inferred, coalesce(type, 'N/A') AS type, delivered_on
    FROM benefit_feed),
ben_daily AS (
    SELECT * FROM ben_clean
    QUALIFY row_number() OVER (PARTITION BY job_id, type, delivered_on ORDER BY inferred DESC) = 1),
ben_marked AS (
    SELECT *, (lag(delivered_on) OVER w IS NULL OR inferred IS DISTINCT FROM lag(inferred) OVER w) AS changed
    FROM ben_daily WINDOW w AS (PARTITION BY job_id, type ORDER BY delivered_on)),
bv_job_benefits AS (
    SELECT job_id, inferred, type,
           max(CASE WHEN changed THEN delivered_on END) OVER (PARTITION BY job_id, type) AS ingest_date
    FROM ben_marked
    QUALIFY row_number() OVER (PARTITION BY job_id, type ORDER BY delivered_on DESC) = 1)
SELECT type, count(DISTINCT job_id) AS jobs,
       count(DISTINCT job_id) / (SELECT count(DISTINCT job_id) FROM bv_job_benefits) AS share,
       count(DISTINCT CASE WHEN inferred = '1' THEN job_id END) AS inferred_jobs
FROM bv_job_benefits GROUP BY type
