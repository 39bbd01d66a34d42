WITH industry_lookup AS (
    SELECT CAST(industry_id AS INTEGER) AS industry_id, coalesce(industry_name, 'N/A') AS industry_name,
           '2024-03-14' AS ingest_date
    FROM industry_list),
bv_job_industries AS (
    SELECT job_id, industry_id, min(delivered_on) AS ingest_date
    FROM job_industry_feed
    WHERE industry_id IN (SELECT industry_id FROM industry_list)
    GROUP BY ALL),
dim_job_industries AS (
    SELECT b.job_id, b.industry_id, l.industry_name, b.ingest_date
    FROM bv_job_industries b LEFT JOIN industry_lookup l ON b.industry_id = l.industry_id),
skill_lookup AS (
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
SELECT i.industry_id, s.skill_abr, max(i.industry_name) AS industry_name,
       max(s.skill_name) AS skill_name, count(DISTINCT i.job_id) AS jobs
FROM dim_job_industries i JOIN dim_job_skills s ON i.job_id = s.job_id
GROUP BY i.industry_id, s.skill_abr
