-- needs: extended_indicator
SELECT CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, municipality_id) AS INTEGER) AS rank,
       municipality_id, municipality_name, admissions, population, rate AS admissions_per_1000
FROM (
  SELECT e.municipality_id, p.nome_municipio AS municipality_name, e.admissions,
         CAST(p.populacao_estimada AS BIGINT) AS population,
         CASE WHEN p.populacao_estimada > 0
              THEN ((2 * 100000 * e.admissions + p.populacao_estimada) // (2 * p.populacao_estimada)) / 100 END AS rate
  FROM extended_indicator e
  JOIN population p ON CAST(p.codigo_municipio AS INTEGER) = e.municipality_id
) t
ORDER BY rate DESC NULLS LAST, municipality_id
LIMIT 10
