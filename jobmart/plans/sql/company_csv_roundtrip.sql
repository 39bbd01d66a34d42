SELECT CAST(company_id AS VARCHAR) AS company_id, name, description, company_size, state, country,
       city, zip_code, address, url, strftime(delivered_on, '%Y-%m-%d') AS delivered_on
FROM company_feed
