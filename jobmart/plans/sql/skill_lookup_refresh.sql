WITH skill_lookup AS (
    SELECT CAST(skill_id AS INTEGER) AS skill_id, coalesce(skills.skill_abr, 'N/A') AS skill_abr,
           coalesce(skills.skill_name, 'N/A') AS skill_name, '2024-03-14' AS ingest_date
    FROM skill_list)
SELECT * FROM skill_lookup
