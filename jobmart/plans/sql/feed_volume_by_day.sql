SELECT 'company_feed' AS feed, delivered_on, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT delivered_on, CAST(company_feed AS VARCHAR) AS t FROM company_feed AS company_feed) GROUP BY delivered_on
UNION ALL
SELECT 'company_industry_feed' AS feed, delivered_on, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT delivered_on, CAST(company_industry_feed AS VARCHAR) AS t FROM company_industry_feed AS company_industry_feed) GROUP BY delivered_on
UNION ALL
SELECT 'company_speciality_feed' AS feed, delivered_on, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT delivered_on, CAST(company_speciality_feed AS VARCHAR) AS t FROM company_speciality_feed AS company_speciality_feed) GROUP BY delivered_on
UNION ALL
SELECT 'headcount_feed' AS feed, delivered_on, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT delivered_on, CAST(headcount_feed AS VARCHAR) AS t FROM headcount_feed AS headcount_feed) GROUP BY delivered_on
UNION ALL
SELECT 'benefit_feed' AS feed, delivered_on, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT delivered_on, CAST(benefit_feed AS VARCHAR) AS t FROM benefit_feed AS benefit_feed) GROUP BY delivered_on
UNION ALL
SELECT 'job_industry_feed' AS feed, delivered_on, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT delivered_on, CAST(job_industry_feed AS VARCHAR) AS t FROM job_industry_feed AS job_industry_feed) GROUP BY delivered_on
UNION ALL
SELECT 'job_skill_feed' AS feed, delivered_on, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT delivered_on, CAST(job_skill_feed AS VARCHAR) AS t FROM job_skill_feed AS job_skill_feed) GROUP BY delivered_on
UNION ALL
SELECT 'salary_feed' AS feed, delivered_on, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT delivered_on, CAST(salary_feed AS VARCHAR) AS t FROM salary_feed AS salary_feed) GROUP BY delivered_on
UNION ALL
SELECT 'posting_feed' AS feed, delivered_on, count(*) AS rows, count(DISTINCT t) AS distinct_rows FROM (SELECT delivered_on, CAST(posting_feed AS VARCHAR) AS t FROM posting_feed AS posting_feed) GROUP BY delivered_on
