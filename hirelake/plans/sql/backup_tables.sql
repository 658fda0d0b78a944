-- One snapshot per stored table under the day's folder, with its row count.
SELECT 'hired_employees' AS table_name, '${backup_folder}/hired_employees.avro' AS path, count(*) AS rows_written FROM hired_employees
UNION ALL SELECT 'departments', '${backup_folder}/departments.avro', count(*) FROM departments
UNION ALL SELECT 'jobs', '${backup_folder}/jobs.avro', count(*) FROM jobs
