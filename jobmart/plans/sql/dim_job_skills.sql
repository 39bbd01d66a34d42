WITH skill_lookup AS (
    SELECT CAST(skill_id AS INTEGER) AS skill_id, coalesce(skills.skill_abr, 'N/A') AS skill_abr,
           coalesce(skills.skill_name, 'N/A') AS skill_name, '2024-03-14' AS ingest_date
    FROM skill_list),
bv_job_skills AS (
    SELECT job_id, coalesce(skill_abr, 'N/A') AS skill_abr, min(delivered_on) AS ingest_date
    FROM job_skill_feed GROUP BY ALL),
dim_job_skills AS (
    SELECT b.job_id, b.skill_abr, l.skill_name, b.ingest_date
    FROM bv_job_skills b LEFT JOIN (SELECT skill_abr, max(skill_name) AS skill_name
                                    FROM skill_lookup GROUP BY skill_abr) l
      ON b.skill_abr = l.skill_abr)
SELECT * FROM dim_job_skills
