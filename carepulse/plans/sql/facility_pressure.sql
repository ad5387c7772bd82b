-- needs: _silver, facility_capacity
SELECT a.facility_id, a.admissions, a.avg_stay_days, c.facility_name, c.municipality_name, c.beds, c.public_beds,
       ((200 * a.admissions + c.beds) // (2 * c.beds)) / 100 AS pressure
FROM (
  SELECT facility_id, count(*) AS admissions,
         ((20 * sum(stay_days) + count(stay_days)) // (2 * count(stay_days))) / 10 AS avg_stay_days
  FROM _silver
  WHERE facility_id IS NOT NULL
  GROUP BY facility_id
) a
JOIN facility_capacity c ON a.facility_id = c.facility_id
WHERE c.beds > 0
