-- needs: _silver, _population_names
SELECT s.chapter, s.municipality_id, s.admissions, p.municipality_name
FROM (
  SELECT chapter, municipality_id, count(*) AS admissions
  FROM _silver
  WHERE municipality_id IS NOT NULL
  GROUP BY chapter, municipality_id
) s
LEFT JOIN _population_names p ON s.municipality_id = p.municipality_id
