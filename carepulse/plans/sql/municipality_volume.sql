-- needs: _silver
SELECT
  municipality_id,
  count(*) AS admissions,
  ((20 * sum(stay_days) + count(stay_days)) // (2 * count(stay_days))) / 10 AS avg_stay_days,
  sign(sum(age)) * ((20 * abs(sum(age)) + count(age)) // (2 * count(age))) / 10 AS avg_age,
  ((2 * CAST(sum(amount_exact) * 1000000 AS HUGEINT) + count(amount_exact) * 10000)
    // (2 * count(amount_exact) * 10000)) / 100 AS avg_amount,
  count(DISTINCT facility_id) AS facilities
FROM _silver
WHERE municipality_id IS NOT NULL
GROUP BY municipality_id
