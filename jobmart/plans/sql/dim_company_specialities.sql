WITH bv_company_specialities AS (
    SELECT company_id, coalesce(speciality, 'N/A') AS speciality, min(delivered_on) AS ingest_date
    FROM company_speciality_feed GROUP BY ALL),
dim_company_specialities AS (
    SELECT company_id, string_agg(DISTINCT speciality, ',' ORDER BY speciality) AS specialities,
           max(ingest_date) AS ingest_date
    FROM bv_company_specialities GROUP BY company_id)
SELECT * FROM dim_company_specialities
