SELECT s.sheet_id, h.header_row, list_transform(s.cells, lambda c: trim(regexp_replace(upper(c), '\s+', ' ', 'g'))) AS norm
FROM population_sheets s
JOIN (
  SELECT sheet_id, min(row_no) AS header_row
  FROM population_sheets
  WHERE len(list_filter(cells, lambda c: c IS NOT NULL AND length(regexp_replace(upper(c), '^\s+|\s+$', '', 'g')) <= 40 AND (
          contains(regexp_replace(upper(c), '^\s+|\s+$', '', 'g'), 'UF') OR contains(regexp_replace(upper(c), '^\s+|\s+$', '', 'g'), 'MUNIC') OR contains(regexp_replace(upper(c), '^\s+|\s+$', '', 'g'), 'POPULA')
          OR contains(regexp_replace(upper(c), '^\s+|\s+$', '', 'g'), 'NOME') OR contains(regexp_replace(upper(c), '^\s+|\s+$', '', 'g'), 'COD')))) >= 3
  GROUP BY sheet_id
) h ON s.sheet_id = h.sheet_id AND s.row_no = h.header_row
