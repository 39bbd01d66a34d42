WITH sal_text AS (
    SELECT salary_id, job_id, delivered_on, coalesce(max_salary, 'N/A') AS mx,
           coalesce(med_salary, 'N/A') AS md, coalesce(min_salary, 'N/A') AS mn,
           coalesce(pay_period, 'N/A') AS pay_period, coalesce(currency, 'N/A') AS currency, coalesce(compensation_type, 'N/A') AS compensation_type
    FROM salary_feed),
sal_typed AS (
    SELECT salary_id, job_id, delivered_on,
           CAST((CASE WHEN regexp_full_match(trim(CAST(mx AS VARCHAR), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(mx AS VARCHAR), ' ') AS DOUBLE) END) AS FLOAT) AS max_salary,
           CAST(CASE WHEN (md = 'N/A' AND mx <> 'N/A' AND mn <> 'N/A') THEN ((CASE WHEN regexp_full_match(trim(CAST(mx AS VARCHAR), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(mx AS VARCHAR), ' ') AS DOUBLE) END) + (CASE WHEN regexp_full_match(trim(CAST(mn AS VARCHAR), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(mn AS VARCHAR), ' ') AS DOUBLE) END)) / 2 ELSE (CASE WHEN regexp_full_match(trim(CAST(md AS VARCHAR), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(md AS VARCHAR), ' ') AS DOUBLE) END) END AS FLOAT) AS med_salary,
           CAST((CASE WHEN regexp_full_match(trim(CAST(mn AS VARCHAR), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(CAST(mn AS VARCHAR), ' ') AS DOUBLE) END) AS FLOAT) AS min_salary, pay_period, currency, compensation_type,
           (md = 'N/A' AND mx <> 'N/A' AND mn <> 'N/A') AS med_imputed
    FROM sal_text),
sal_daily AS (
    SELECT * FROM sal_typed
    QUALIFY row_number() OVER (PARTITION BY salary_id, job_id, delivered_on
                               ORDER BY max_salary DESC NULLS LAST, med_salary DESC NULLS LAST, min_salary DESC NULLS LAST, pay_period DESC NULLS LAST, currency DESC NULLS LAST, compensation_type DESC NULLS LAST, med_imputed DESC) = 1),
sal_marked AS (
    SELECT *, (lag(delivered_on) OVER w IS NULL OR max_salary IS DISTINCT FROM lag(max_salary) OVER w OR med_salary IS DISTINCT FROM lag(med_salary) OVER w OR min_salary IS DISTINCT FROM lag(min_salary) OVER w OR pay_period IS DISTINCT FROM lag(pay_period) OVER w OR currency IS DISTINCT FROM lag(currency) OVER w OR compensation_type IS DISTINCT FROM lag(compensation_type) OVER w) AS changed
    FROM sal_daily WINDOW w AS (PARTITION BY salary_id, job_id ORDER BY delivered_on)),
sal_final AS (
    SELECT salary_id, job_id, max_salary, med_salary, min_salary, pay_period, currency, compensation_type,
           last_value(CASE WHEN changed THEN med_imputed END IGNORE NULLS) OVER (
               PARTITION BY salary_id, job_id ORDER BY delivered_on
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS med_imputed,
           max(CASE WHEN changed THEN delivered_on END) OVER (PARTITION BY salary_id, job_id) AS ingest_date
    FROM sal_marked
    QUALIFY row_number() OVER (PARTITION BY salary_id, job_id ORDER BY delivered_on DESC) = 1),
bv_job_salaries AS (
    SELECT salary_id, job_id, max_salary, med_salary, min_salary, pay_period, currency, compensation_type, ingest_date FROM sal_final)
SELECT * FROM bv_job_salaries
