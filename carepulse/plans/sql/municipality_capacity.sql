-- needs: facility_capacity, facility_municipality
SELECT
  m.municipality_id,
  CAST(sum(c.beds) AS BIGINT) AS beds,
  CAST(sum(c.public_beds) AS BIGINT) AS public_beds,
  CAST(sum(c.icu_beds) AS BIGINT) AS icu_beds,
  count(DISTINCT c.facility_id) AS facilities_with_capacity
FROM facility_capacity c
JOIN facility_municipality m ON c.facility_id = m.facility_id
GROUP BY m.municipality_id
