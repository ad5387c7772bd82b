-- needs: _every_month
WITH rows_of_year AS (
  SELECT municipality_id, chapter, CAST(MES_CMPT AS INTEGER) AS month FROM _every_month WHERE ANO_CMPT = '2024' AND municipality_id IS NOT NULL
), months AS (
  SELECT DISTINCT month FROM rows_of_year
), groups AS (
  SELECT DISTINCT municipality_id, chapter FROM rows_of_year
  UNION ALL
  SELECT DISTINCT municipality_id, NULL FROM rows_of_year
), filled AS (
  SELECT g.municipality_id, g.chapter, m.month, count(r.month) AS n
  FROM groups g CROSS JOIN months m
  LEFT JOIN rows_of_year r ON r.municipality_id = g.municipality_id AND r.month = m.month AND (g.chapter IS NULL OR r.chapter = g.chapter)
  GROUP BY ALL
), sums AS (
  SELECT municipality_id, chapter, CAST(sum(n) AS BIGINT) AS admissions,
    CAST(count(*) * sum(n * month) - sum(month) * sum(n) AS BIGINT) AS above,
    CAST(count(*) * sum(month * month) - sum(month) * sum(month) AS BIGINT) AS below, count(*) AS k
  FROM filled GROUP BY ALL
)
SELECT municipality_id, chapter, admissions,
  CASE WHEN below > 0 THEN sign(above) * ((200 * abs(above) + below) // (2 * below)) / 100 END AS monthly_change,
  CASE WHEN below > 0 THEN sign(above) * ((2000 * abs(above) * k + below * admissions) // (2 * below * admissions)) / 1000 END AS growth_rate
FROM sums
