-- needs: extended_indicator, directory_codes
SELECT e.municipality_id, e.municipality_name, d.directory_name,
       coalesce(e.municipality_name, d.directory_name, CAST(e.municipality_id AS VARCHAR)) AS label
FROM extended_indicator e
LEFT JOIN (SELECT municipality_id, min(name) AS directory_name FROM directory_codes GROUP BY 1) d
  ON d.municipality_id = e.municipality_id
