SELECT upper(substr(source_file, 1, 2)) AS family, upper(substr(source_file, 1, 2)) = 'RD' AS kept,
       count(DISTINCT source_file) AS files, count(*) AS rows
FROM raw_admissions
GROUP BY 1
