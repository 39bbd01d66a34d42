WITH RECURSIVE companies_clean AS (
    SELECT company_id, delivered_on, coalesce(name, 'N/A') AS name, coalesce(description, 'N/A') AS description,
           TRY_CAST(trunc((CASE WHEN regexp_full_match(trim(CAST(company_size AS VARCHAR), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(company_size AS VARCHAR), ' ') AS DOUBLE) END)) AS INTEGER) AS company_size,
           CASE WHEN coalesce(state, 'N/A') IN ('0') THEN 'N/A' ELSE coalesce(state, 'N/A') END AS state, CASE WHEN coalesce(country, 'N/A') IN ('0') THEN 'N/A' ELSE coalesce(country, 'N/A') END AS country, CASE WHEN coalesce(city, 'N/A') IN ('0') THEN 'N/A' ELSE coalesce(city, 'N/A') END AS city,
           CASE WHEN coalesce(zip_code, 'N/A') IN ('0') THEN 'N/A' ELSE coalesce(zip_code, 'N/A') END AS zip_code, CASE WHEN coalesce(address, 'N/A') IN ('0', '-', '.') THEN 'N/A' ELSE coalesce(address, 'N/A') END AS address, coalesce(url, 'N/A') AS url
    FROM company_feed),
companies_daily AS (
    SELECT * FROM companies_clean
    QUALIFY row_number() OVER (PARTITION BY company_id, delivered_on ORDER BY name DESC NULLS LAST, description DESC NULLS LAST, company_size DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST, zip_code DESC NULLS LAST, address DESC NULLS LAST, url DESC NULLS LAST) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY delivered_on) AS k FROM companies_daily),
fold AS (
    SELECT company_id, k, name, description, company_size, state, country, city, zip_code, address, url, delivered_on AS ingest_date FROM numbered WHERE k = 1
    UNION ALL
    SELECT company_id, k, CASE WHEN upd THEN d_name ELSE f_name END, CASE WHEN upd THEN d_description ELSE f_description END, CASE WHEN upd THEN d_company_size ELSE f_company_size END, CASE WHEN upd THEN d_state ELSE f_state END, CASE WHEN upd THEN d_country ELSE f_country END, CASE WHEN upd THEN d_city ELSE f_city END, CASE WHEN upd THEN d_zip_code ELSE f_zip_code END, CASE WHEN upd THEN d_address ELSE f_address END, CASE WHEN upd THEN d_url ELSE f_url END,
           CASE WHEN upd THEN d_day ELSE f_day END
    FROM (
        SELECT d.company_id, d.k, d.delivered_on AS d_day, f.ingest_date AS f_day,
               d.name AS d_name, f.name AS f_name, d.description AS d_description, f.description AS f_description, d.company_size AS d_company_size, f.company_size AS f_company_size, d.state AS d_state, f.state AS f_state, d.country AS d_country, f.country AS f_country, d.city AS d_city, f.city AS f_city, d.zip_code AS d_zip_code, f.zip_code AS f_zip_code, d.address AS d_address, f.address AS f_address, d.url AS d_url, f.url AS f_url,
               (coalesce(f.name <> d.name, false) OR coalesce(f.description <> d.description, false) OR coalesce(f.company_size <> d.company_size, false) OR coalesce(f.state <> d.state, false) OR coalesce(f.country <> d.country, false) OR coalesce(f.city <> d.city, false) OR coalesce(f.zip_code <> d.zip_code, false) OR coalesce(f.address <> d.address, false) OR coalesce(f.url <> d.url, false)) AS upd
        FROM fold f JOIN numbered d ON d.company_id = f.company_id AND d.k = f.k + 1))
SELECT company_id, name, description, company_size, state, country, city, zip_code, address, url, ingest_date
FROM fold QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY k DESC) = 1
