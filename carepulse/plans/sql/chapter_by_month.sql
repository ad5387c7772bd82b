-- needs: _silver
SELECT chapter, period_year, period_month, count(*) AS admissions,
       TRY_CAST(period_year AS INTEGER) * 100 + TRY_CAST(period_month AS INTEGER) AS year_month
FROM _silver
GROUP BY chapter, period_year, period_month
