SELECT 'company_feed' AS feed, delivered_on, concat_ws('|', coalesce(CAST(company_id AS VARCHAR), '')) AS key_text, count(*) AS n, count(DISTINCT CAST(company_feed AS VARCHAR)) AS distinct_rows FROM company_feed AS company_feed GROUP BY delivered_on, company_id HAVING count(*) > 1
UNION ALL
SELECT 'headcount_feed' AS feed, delivered_on, concat_ws('|', coalesce(CAST(company_id AS VARCHAR), ''), coalesce(CAST(time_recorded AS VARCHAR), '')) AS key_text, count(*) AS n, count(DISTINCT CAST(headcount_feed AS VARCHAR)) AS distinct_rows FROM headcount_feed AS headcount_feed GROUP BY delivered_on, company_id, time_recorded HAVING count(*) > 1
UNION ALL
SELECT 'salary_feed' AS feed, delivered_on, concat_ws('|', coalesce(CAST(salary_id AS VARCHAR), ''), coalesce(CAST(job_id AS VARCHAR), '')) AS key_text, count(*) AS n, count(DISTINCT CAST(salary_feed AS VARCHAR)) AS distinct_rows FROM salary_feed AS salary_feed GROUP BY delivered_on, salary_id, job_id HAVING count(*) > 1
UNION ALL
SELECT 'posting_feed' AS feed, delivered_on, concat_ws('|', coalesce(CAST(job_id AS VARCHAR), ''), coalesce(CAST(formatted_work_type AS VARCHAR), '')) AS key_text, count(*) AS n, count(DISTINCT CAST(posting_feed AS VARCHAR)) AS distinct_rows FROM posting_feed AS posting_feed GROUP BY delivered_on, job_id, formatted_work_type HAVING count(*) > 1
UNION ALL
SELECT 'benefit_feed' AS feed, delivered_on, concat_ws('|', coalesce(CAST(job_id AS VARCHAR), ''), coalesce(CAST(type AS VARCHAR), '')) AS key_text, count(*) AS n, count(DISTINCT CAST(benefit_feed AS VARCHAR)) AS distinct_rows FROM benefit_feed AS benefit_feed GROUP BY delivered_on, job_id, type HAVING count(*) > 1
