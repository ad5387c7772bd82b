-- needs: _silver
SELECT facility_id, count(*) AS admissions, sum(stay_days) AS stay_days, sum(expected) AS expected_days,
  CASE WHEN sum(expected) <> 0 THEN sum(stay_days) / sum(expected) END AS stay_ratio
FROM (SELECT *, avg(stay_days) OVER (PARTITION BY chapter, sex, floor(age / 10)) AS expected FROM _silver) a
WHERE facility_id IS NOT NULL
GROUP BY facility_id
