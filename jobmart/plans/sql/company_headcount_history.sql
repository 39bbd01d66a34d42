WITH ec_clean AS (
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
    FROM bv_employee_counts)
SELECT * FROM fact_employee_growth WHERE company_id = 1
