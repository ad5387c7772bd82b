-- needs: _silver
SELECT
  chapter,
  count(*) AS admissions,
  ((20 * sum(stay_days) + count(stay_days)) // (2 * count(stay_days))) / 10 AS avg_stay_days,
  ((2 * CAST(sum(amount_exact) * 1000000 AS HUGEINT) + count(amount_exact) * 10000)
    // (2 * count(amount_exact) * 10000)) / 100 AS avg_amount
FROM _silver
GROUP BY chapter
