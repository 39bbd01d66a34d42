WITH industry_lookup AS (
    SELECT CAST(industry_id AS INTEGER) AS industry_id, coalesce(industry_name, 'N/A') AS industry_name,
           '2024-03-14' AS ingest_date
    FROM industry_list)
SELECT * FROM industry_lookup
