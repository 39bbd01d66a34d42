WITH bv_company_specialities AS (
    SELECT company_id, coalesce(speciality, 'N/A') AS speciality, min(delivered_on) AS ingest_date
    FROM company_speciality_feed GROUP BY ALL)
SELECT * FROM bv_company_specialities
