WITH bv_job_skills AS (
    SELECT job_id, coalesce(skill_abr, 'N/A') AS skill_abr, min(delivered_on) AS ingest_date
    FROM job_skill_feed GROUP BY ALL)
SELECT job_id, list_sort(list(DISTINCT skill_abr)) AS skills,
       CAST(count(DISTINCT skill_abr) AS INTEGER) AS n_skills
FROM bv_job_skills GROUP BY job_id
