SELECT CAST(job_id AS VARCHAR) AS job_id, CAST(company_id AS VARCHAR) AS company_id, CAST(title AS VARCHAR) AS title, CAST(description AS VARCHAR) AS description, CAST(max_salary AS VARCHAR) AS max_salary, CAST(med_salary AS VARCHAR) AS med_salary, CAST(min_salary AS VARCHAR) AS min_salary, CAST(pay_period AS VARCHAR) AS pay_period, CAST(formatted_work_type AS VARCHAR) AS formatted_work_type, CAST(location AS VARCHAR) AS location, CAST(applies AS VARCHAR) AS applies, CAST(original_listed_time AS VARCHAR) AS original_listed_time, CAST(remote_allowed AS VARCHAR) AS remote_allowed, CAST(views AS VARCHAR) AS views, CAST(job_posting_url AS VARCHAR) AS job_posting_url, CAST(application_url AS VARCHAR) AS application_url, CAST(application_type AS VARCHAR) AS application_type, CAST(expiry AS VARCHAR) AS expiry, CAST(closed_time AS VARCHAR) AS closed_time, CAST(formatted_experience_level AS VARCHAR) AS formatted_experience_level, CAST(skills_desc AS VARCHAR) AS skills_desc, CAST(listed_time AS VARCHAR) AS listed_time, CAST(posting_domain AS VARCHAR) AS posting_domain, CAST(sponsored AS VARCHAR) AS sponsored, CAST(work_type AS VARCHAR) AS work_type, CAST(currency AS VARCHAR) AS currency, CAST(compensation_type AS VARCHAR) AS compensation_type, CAST(scraped AS VARCHAR) AS scraped FROM posting_feed
