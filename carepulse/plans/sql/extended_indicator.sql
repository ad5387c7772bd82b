-- needs: capacity_indicator, dominant_chapter, _population_names
SELECT
  i.municipality_id, i.admissions, i.avg_stay_days, i.facilities, i.beds, i.public_beds, i.pressure,
  i.public_bed_share, d.dominant_chapter, d.dominant_share, p.municipality_name, p.population,
  CASE WHEN p.population > 0 THEN ((2 * 100000 * i.admissions + p.population) // (2 * p.population)) / 100 END
    AS admissions_per_1000
FROM capacity_indicator i
LEFT JOIN dominant_chapter d ON i.municipality_id = d.municipality_id
LEFT JOIN _population_names p ON i.municipality_id = p.municipality_id
