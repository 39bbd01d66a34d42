WITH bv_company_industries AS (
    SELECT company_id, coalesce(industry, 'N/A') AS industry, min(delivered_on) AS ingest_date
    FROM company_industry_feed GROUP BY ALL)
SELECT * FROM bv_company_industries
