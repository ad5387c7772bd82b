-- needs: residence_flow
SELECT
  municipality_id,
  sum(admissions) AS admissions,
  coalesce(sum(admissions) FILTER (WHERE NOT from_elsewhere), 0) AS resident_admissions,
  coalesce(sum(admissions) FILTER (WHERE from_elsewhere), 0) AS inflow_admissions,
  coalesce(sum(admissions) FILTER (WHERE from_elsewhere IS NULL), 0) AS unknown_residence,
  count(*) FILTER (WHERE from_elsewhere) AS home_municipalities,
  ((20000 * coalesce(sum(admissions) FILTER (WHERE from_elsewhere), 0) + sum(admissions))
    // (2 * sum(admissions))) / 10000 AS inflow_share
FROM residence_flow
WHERE municipality_id IS NOT NULL
GROUP BY municipality_id
