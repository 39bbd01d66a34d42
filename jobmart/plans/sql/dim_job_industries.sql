WITH industry_lookup AS (
    SELECT CAST(industry_id AS INTEGER) AS industry_id, coalesce(industry_name, 'N/A') AS industry_name,
           '2024-03-14' AS ingest_date
    FROM industry_list),
bv_job_industries AS (
    SELECT job_id, industry_id, min(delivered_on) AS ingest_date
    FROM job_industry_feed
    WHERE industry_id IN (SELECT industry_id FROM industry_list)
    GROUP BY ALL),
dim_job_industries AS (
    SELECT b.job_id, b.industry_id, l.industry_name, b.ingest_date
    FROM bv_job_industries b LEFT JOIN industry_lookup l ON b.industry_id = l.industry_id)
SELECT * FROM dim_job_industries
