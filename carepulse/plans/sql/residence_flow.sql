-- needs: _silver
SELECT
  residence_municipality_id,
  municipality_id,
  residence_municipality_id <> municipality_id AS from_elsewhere,
  count(*) AS admissions,
  ((200 * sum(stay_days) + count(stay_days)) // (2 * count(stay_days))) / 100 AS avg_stay_days,
  CAST(sum(amount_exact) AS DOUBLE) AS total_amount
FROM _silver
GROUP BY residence_municipality_id, municipality_id
