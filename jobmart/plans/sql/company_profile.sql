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
bv_company_industries AS (
    SELECT company_id, coalesce(industry, 'N/A') AS industry, min(delivered_on) AS ingest_date
    FROM company_industry_feed GROUP BY ALL),
dim_company_industries AS (
    SELECT company_id, string_agg(DISTINCT industry, ', ' ORDER BY industry) AS industries,
           max(ingest_date) AS ingest_date
    FROM bv_company_industries GROUP BY company_id),
bv_company_specialities AS (
    SELECT company_id, coalesce(speciality, 'N/A') AS speciality, min(delivered_on) AS ingest_date
    FROM company_speciality_feed GROUP BY ALL),
dim_company_specialities AS (
    SELECT company_id, string_agg(DISTINCT speciality, ',' ORDER BY speciality) AS specialities,
           max(ingest_date) AS ingest_date
    FROM bv_company_specialities GROUP BY company_id),
ec_clean AS (
    SELECT company_id, coalesce(time_recorded, 'N/A') AS time_recorded,
           TRY_CAST(trunc((CASE WHEN regexp_full_match(trim(CAST(employee_count AS VARCHAR), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(employee_count AS VARCHAR), ' ') AS DOUBLE) END)) AS INTEGER) AS employee_count, TRY_CAST(trunc((CASE WHEN regexp_full_match(trim(CAST(follower_count AS VARCHAR), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(follower_count AS VARCHAR), ' ') AS DOUBLE) END)) AS INTEGER) AS follower_count,
           TRY_CAST(trunc((CASE WHEN regexp_full_match(trim(CAST(coalesce(time_recorded, 'N/A') AS VARCHAR), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(coalesce(time_recorded, 'N/A') AS VARCHAR), ' ') AS DOUBLE) END)) AS BIGINT) AS secs, delivered_on
    FROM headcount_feed),
bv_employee_counts AS (
    SELECT company_id, employee_count, follower_count, time_recorded,
           make_timestamp(secs * 1000000) AS date_time_recorded,
           CAST(make_timestamp(secs * 1000000) AS DATE) AS date_recorded,
           delivered_on AS ingest_date
    FROM ec_clean
    QUALIFY row_number() OVER (PARTITION BY company_id, time_recorded
                               ORDER BY delivered_on, employee_count DESC NULLS LAST,
                                        follower_count DESC NULLS LAST) = 1),
fact_employee_growth AS (
    SELECT company_id, CAST(employee_count AS BIGINT) AS employee_count,
           CAST(follower_count AS BIGINT) AS follower_count, time_recorded, date_time_recorded,
           date_recorded,
           CAST(max(employee_count) OVER (PARTITION BY company_id) AS BIGINT) AS total_employees_as_of_now,
           CAST(max(follower_count) OVER (PARTITION BY company_id) AS BIGINT) AS total_followers_as_of_now,
           ingest_date
    FROM bv_employee_counts),
latest_headcount AS (
    SELECT company_id, time_recorded, date_time_recorded, employee_count, follower_count
    FROM fact_employee_growth WHERE date_time_recorded IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_id
                               ORDER BY date_time_recorded DESC, time_recorded DESC) = 1),
post_clean AS (
    SELECT job_id, title, coalesce(company_id, 0) AS company_id, location AS locations,
           CASE WHEN applies IS NULL THEN 0 ELSE TRY_CAST(trunc((CASE WHEN regexp_full_match(trim(CAST(applies AS VARCHAR), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(applies AS VARCHAR), ' ') AS DOUBLE) END)) AS INTEGER) END AS applies,
           original_listed_time, coalesce(remote_allowed, '0') AS remote_allowed,
           CASE WHEN views IS NULL THEN 0 ELSE TRY_CAST(trunc((CASE WHEN regexp_full_match(trim(CAST(views AS VARCHAR), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(views AS VARCHAR), ' ') AS DOUBLE) END)) AS INTEGER) END AS views,
           job_posting_url, application_url, application_type, expiry, closed_time,
           coalesce(formatted_experience_level, 'N/A') AS experience_level, listed_time,
           posting_domain, sponsored, formatted_work_type AS work_type, scraped, delivered_on
    FROM posting_feed),
bv_job_postings AS (
    SELECT job_id, title, company_id, locations, applies, original_listed_time, remote_allowed,
           views, job_posting_url, application_url, application_type, expiry, closed_time,
           experience_level, listed_time, posting_domain, sponsored, work_type, scraped,
           delivered_on AS ingest_date
    FROM post_clean
    QUALIFY row_number() OVER (PARTITION BY job_id, work_type
                               ORDER BY delivered_on DESC, title DESC NULLS LAST, company_id DESC NULLS LAST, locations DESC NULLS LAST, applies DESC NULLS LAST, original_listed_time DESC NULLS LAST, remote_allowed DESC NULLS LAST, views DESC NULLS LAST, job_posting_url DESC NULLS LAST, application_url DESC NULLS LAST, application_type DESC NULLS LAST, expiry DESC NULLS LAST, closed_time DESC NULLS LAST, experience_level DESC NULLS LAST, listed_time DESC NULLS LAST, posting_domain DESC NULLS LAST, sponsored DESC NULLS LAST, scraped DESC NULLS LAST) = 1)
SELECT c.company_id, c.name, c.formatted_company_size, i.industries, s.specialities,
       CAST(l.employee_count AS BIGINT) AS latest_employee_count,
       CAST(l.follower_count AS BIGINT) AS latest_follower_count,
       (SELECT count(DISTINCT p.job_id) FROM bv_job_postings p WHERE p.company_id = c.company_id) AS jobs
FROM dim_companies c
LEFT JOIN dim_company_industries i ON c.company_id = i.company_id
LEFT JOIN dim_company_specialities s ON c.company_id = s.company_id
LEFT JOIN latest_headcount l ON c.company_id = l.company_id
