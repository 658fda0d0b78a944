-- Stored hires per year against what the two yearly reports make of them.
WITH rows_of AS (
    SELECT CASE WHEN regexp_full_match(substr(hire_datetime, 1, 4), '[0-9]{4}') THEN substr(hire_datetime, 1, 4) END AS year,
           coalesce(substr(hire_datetime, 6, 2) IN ('01', '04', '07', '10'), false) AS counted,
           row_number() OVER (PARTITION BY id, name, hire_datetime, department_id, job_id) > 1 AS again,
           (SELECT count(*) FROM departments d WHERE d.id = h.department_id) AS in_departments,
           (SELECT count(*) FROM jobs j WHERE j.id = h.job_id) AS in_jobs
    FROM hired_employees h
)
SELECT year, count(*) AS hires, count(*) FILTER (WHERE again) AS repeated,
       count(*) FILTER (WHERE in_departments = 0) AS no_department,
       count(*) FILTER (WHERE in_jobs = 0) AS no_job,
       count(*) FILTER (WHERE in_jobs > 0 AND in_departments > 0 AND NOT counted) AS uncounted_month,
       count(*) FILTER (WHERE in_jobs * in_departments > 1) AS multiplied,
       CAST(sum(CASE WHEN year IS NOT NULL AND counted THEN in_jobs * in_departments ELSE 0 END) AS BIGINT) AS quarter_total,
       CAST(sum(CASE WHEN year IS NOT NULL THEN in_departments ELSE 0 END) AS BIGINT) AS department_total
FROM rows_of GROUP BY year
