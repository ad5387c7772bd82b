-- needs: sheet_layout
SELECT sheet_id, uf,
       CAST(substr(lpad(state_code, CAST(greatest(2, length(state_code)) AS INTEGER), '0') || lpad(local_code, CAST(greatest(5, length(local_code)) AS INTEGER), '0'), 1, 6) AS BIGINT)
         AS codigo_municipio,
       nome_municipio, CAST(population AS BIGINT) AS populacao_estimada
FROM (
  SELECT s.sheet_id, s.cells[l.state_pos] AS uf, s.cells[l.state_code_pos] AS state_code,
         s.cells[l.local_code_pos] AS local_code, s.cells[l.name_pos] AS nome_municipio,
         s.cells[l.population_pos] AS population
  FROM population_sheets s
  JOIN sheet_layout l ON s.sheet_id = l.sheet_id AND s.row_no > l.header_row
) t
WHERE length(uf) = 2 AND regexp_full_match(state_code, '[0-9]+') AND regexp_full_match(local_code, '[0-9]+')
  AND regexp_full_match(population, '[0-9]+') AND uf = 'SP'
