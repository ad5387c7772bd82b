-- needs: _sheet_header
SELECT sheet_id, CAST(header_row AS INTEGER) AS header_row,
  CAST(coalesce(nullif(list_position(norm, 'UF'), 0),
       nullif(list_position(list_transform(norm, lambda c: contains(c, 'UF')), true), 0)) AS INTEGER) AS state_pos,
  CAST(coalesce(
       nullif(list_position(list_transform(norm, lambda c: c IN ('COD. UF', 'COD.UF', 'CÓD. UF')), true), 0),
       nullif(list_position(list_transform(norm, lambda c: contains(c, 'COD. UF') OR contains(c, 'COD.UF')
              OR contains(c, 'CÓD. UF')), true), 0)) AS INTEGER) AS state_code_pos,
  CAST(coalesce(
       nullif(list_position(list_transform(norm, lambda c: c IN ('COD. MUNIC', 'COD.MUNIC', 'CÓD. MUNIC')), true), 0),
       nullif(list_position(list_transform(norm, lambda c: contains(c, 'COD. MUNIC') OR contains(c, 'COD.MUNIC')
              OR contains(c, 'CÓD. MUNIC')), true), 0)) AS INTEGER) AS local_code_pos,
  CAST(coalesce(
       nullif(list_position(list_transform(norm, lambda c: c IN ('MUNICÍPIO', 'MUNICIPIO', 'NOME DO MUNIC')), true), 0),
       nullif(list_position(list_transform(norm, lambda c: contains(c, 'MUNICÍPIO') OR contains(c, 'MUNICIPIO')
              OR contains(c, 'NOME DO MUNIC')), true), 0)) AS INTEGER) AS name_pos,
  CAST(coalesce(
       nullif(list_position(list_transform(norm, lambda c: c IN ('POPULAÇÃO', 'POPULACAO')), true), 0),
       nullif(list_position(list_transform(norm, lambda c: contains(c, 'POPULAÇÃO') OR contains(c, 'POPULACAO')), true), 0))
       AS INTEGER) AS population_pos
FROM _sheet_header
