WITH bv_job_skills AS (
    SELECT job_id, coalesce(skill_abr, 'N/A') AS skill_abr, min(delivered_on) AS ingest_date
    FROM job_skill_feed GROUP BY ALL)
SELECT * FROM bv_job_skills WHERE false
