SELECT job_id, company_id, title, description, views, delivered_on FROM posting_feed
