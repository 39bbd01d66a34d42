WITH post_clean AS (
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
SELECT experience_level, count(*) AS postings,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(applies), 0) AS BIGINT) AS total_applies,
       CASE WHEN coalesce(sum(views), 0) <> 0
            THEN CAST(coalesce(sum(applies), 0) AS DOUBLE) / sum(views) END AS apply_rate
FROM bv_job_postings GROUP BY experience_level
