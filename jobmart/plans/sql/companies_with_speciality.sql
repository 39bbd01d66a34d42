WITH companies_clean AS (
    SELECT company_id, delivered_on, coalesce(name, 'N/A') AS name, coalesce(description, 'N/A') AS description,
           TRY_CAST(trunc((CASE WHEN regexp_full_match(trim(CAST(company_size AS VARCHAR), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(company_size AS VARCHAR), ' ') AS DOUBLE) END)) AS INTEGER) AS company_size,
           CASE WHEN coalesce(state, 'N/A') IN ('0') THEN 'N/A' ELSE coalesce(state, 'N/A') END AS state, CASE WHEN coalesce(country, 'N/A') IN ('0') THEN 'N/A' ELSE coalesce(country, 'N/A') END AS country, CASE WHEN coalesce(city, 'N/A') IN ('0') THEN 'N/A' ELSE coalesce(city, 'N/A') END AS city,
           CASE WHEN coalesce(zip_code, 'N/A') IN ('0') THEN 'N/A' ELSE coalesce(zip_code, 'N/A') END AS zip_code, CASE WHEN coalesce(address, 'N/A') IN ('0', '-', '.') THEN 'N/A' ELSE coalesce(address, 'N/A') END AS address, coalesce(url, 'N/A') AS url
    FROM company_feed),
companies_daily AS (
    SELECT * FROM companies_clean
    QUALIFY row_number() OVER (PARTITION BY company_id, delivered_on ORDER BY name DESC NULLS LAST, description DESC NULLS LAST, company_size DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST, zip_code DESC NULLS LAST, address DESC NULLS LAST, url DESC NULLS LAST) = 1),
companies_marked AS (
    SELECT *, (lag(delivered_on) OVER w IS NULL OR name IS DISTINCT FROM lag(name) OVER w OR description IS DISTINCT FROM lag(description) OVER w OR company_size IS DISTINCT FROM lag(company_size) OVER w OR state IS DISTINCT FROM lag(state) OVER w OR country IS DISTINCT FROM lag(country) OVER w OR city IS DISTINCT FROM lag(city) OVER w OR zip_code IS DISTINCT FROM lag(zip_code) OVER w OR address IS DISTINCT FROM lag(address) OVER w OR url IS DISTINCT FROM lag(url) OVER w) AS changed
    FROM companies_daily WINDOW w AS (PARTITION BY company_id ORDER BY delivered_on)),
bv_companies AS (
    SELECT company_id, name, description, company_size, state, country, city, zip_code, address, url,
           max(CASE WHEN changed THEN delivered_on END) OVER (PARTITION BY company_id) AS ingest_date
    FROM companies_marked
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY delivered_on DESC) = 1),
dim_companies AS (
    SELECT company_id, name, description, company_size,
           CASE WHEN company_size BETWEEN 0 AND 2 THEN 'small'
                WHEN company_size BETWEEN 3 AND 5 THEN 'medium'
                WHEN company_size >= 6 THEN 'large' ELSE 'N/A' END AS formatted_company_size,
           state, country, city, zip_code, address, url, ingest_date
    FROM bv_companies),
bv_company_specialities AS (
    SELECT company_id, coalesce(speciality, 'N/A') AS speciality, min(delivered_on) AS ingest_date
    FROM company_speciality_feed GROUP BY ALL),
dim_company_specialities AS (
    SELECT company_id, string_agg(DISTINCT speciality, ',' ORDER BY speciality) AS specialities,
           max(ingest_date) AS ingest_date
    FROM bv_company_specialities GROUP BY company_id)
SELECT company_id, name, company_size, formatted_company_size, state, country, city, ingest_date
FROM dim_companies
WHERE company_id IN (SELECT company_id FROM dim_company_specialities)
