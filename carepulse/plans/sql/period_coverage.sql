-- needs: ingest_admissions
SELECT e.period_year, e.period_month, count(a.MES_CMPT) AS rows, count(a.MES_CMPT) > 0 AS arrived
FROM (VALUES ('2024', '02'), ('2024', '06'), ('2024', '08'), ('2024', '12')) e(period_year, period_month)
LEFT JOIN ingest_admissions a ON a.ANO_CMPT = e.period_year AND a.MES_CMPT = e.period_month
GROUP BY e.period_year, e.period_month
