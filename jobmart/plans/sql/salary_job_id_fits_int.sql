SELECT salary_id, job_id, delivered_on, job_id BETWEEN -2147483648 AND 2147483647 AS fits_int
FROM salary_feed
