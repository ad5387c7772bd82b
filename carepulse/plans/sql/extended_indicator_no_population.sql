-- needs: capacity_indicator, dominant_chapter
SELECT
  i.municipality_id, i.admissions, i.avg_stay_days, i.facilities, i.beds, i.public_beds, i.pressure,
  i.public_bed_share, d.dominant_chapter, d.dominant_share, CAST(NULL AS VARCHAR) AS municipality_name,
  CAST(NULL AS BIGINT) AS population, CAST(NULL AS DOUBLE) AS admissions_per_1000
FROM capacity_indicator i
LEFT JOIN dominant_chapter d ON i.municipality_id = d.municipality_id
