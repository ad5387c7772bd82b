-- needs: municipality_volume, municipality_capacity
SELECT
  v.municipality_id,
  v.admissions,
  v.avg_stay_days,
  v.facilities,
  c.beds,
  c.public_beds,
  CASE WHEN c.beds > 0 THEN ((200 * v.admissions + c.beds) // (2 * c.beds)) / 100 END AS pressure,
  CASE WHEN c.beds > 0 THEN sign(c.public_beds) * ((2000 * abs(c.public_beds) + c.beds) // (2 * c.beds)) / 1000 END
    AS public_bed_share
FROM municipality_volume v
LEFT JOIN municipality_capacity c ON v.municipality_id = c.municipality_id
