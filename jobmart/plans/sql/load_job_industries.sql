WITH bv_job_industries AS (
    SELECT job_id, industry_id, min(delivered_on) AS ingest_date
    FROM job_industry_feed
    WHERE industry_id IN (SELECT industry_id FROM industry_list)
    GROUP BY ALL)
SELECT * FROM bv_job_industries
