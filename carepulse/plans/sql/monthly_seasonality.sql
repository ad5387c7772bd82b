-- needs: _silver
SELECT
  period_year,
  period_month,
  count(*) AS admissions,
  ((20 * sum(stay_days) + count(stay_days)) // (2 * count(stay_days))) / 10 AS avg_stay_days,
  ((2 * CAST(sum(amount_exact) * 1000000 AS HUGEINT) + count(amount_exact) * 10000)
    // (2 * count(amount_exact) * 10000)) / 100 AS avg_amount,
  CAST(sum(amount_exact) AS DOUBLE) AS total_amount,
  TRY_CAST(period_year AS INTEGER) * 100 + TRY_CAST(period_month AS INTEGER) AS year_month
FROM _silver
GROUP BY period_year, period_month
