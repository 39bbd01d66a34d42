WITH bv_company_industries AS (
    SELECT company_id, coalesce(industry, 'N/A') AS industry, min(delivered_on) AS ingest_date
    FROM company_industry_feed GROUP BY ALL),
dim_company_industries AS (
    SELECT company_id, string_agg(DISTINCT industry, ', ' ORDER BY industry) AS industries,
           max(ingest_date) AS ingest_date
    FROM bv_company_industries GROUP BY company_id)
SELECT * FROM dim_company_industries
