SELECT job_id, industry_id, delivered_on, 'invalid industry ids' AS reason
FROM job_industry_feed
WHERE industry_id IS NULL OR industry_id NOT IN (SELECT industry_id FROM industry_list)
