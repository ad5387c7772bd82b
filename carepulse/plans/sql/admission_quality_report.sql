-- needs: _raw_chapters
SELECT
  source_file,
  count(*) AS rows,
  count(*) FILTER (WHERE bad_stay) AS bad_stay,
  count(*) FILTER (WHERE bad_amount) AS bad_amount,
  count(*) FILTER (WHERE admitted IS NULL) AS bad_admitted_on,
  count(*) FILTER (WHERE discharged IS NULL) AS bad_discharged_on,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(MUNIC_MOV, '[0-9]+'), false)) AS bad_municipality,
  count(*) FILTER (WHERE chapter = 'Não classificado') AS unclassified,
  count(*) FILTER (WHERE NOT bad_stay AND NOT bad_amount) AS kept
FROM (
  SELECT *,
    coalesce(NOT regexp_full_match(DIAS_PERM, '-?[0-9]+') OR regexp_matches(DIAS_PERM, '^-0*[1-9]'), true) AS bad_stay,
    coalesce(NOT regexp_full_match(VAL_TOT, '-?[0-9]+(\.[0-9]+)?') OR regexp_matches(VAL_TOT, '^-[0.]*[1-9]'), true)
      AS bad_amount,
    CASE WHEN regexp_full_match(DT_INTER, '[0-9]{8}') THEN try_strptime(DT_INTER, '%Y%m%d') END AS admitted,
    CASE WHEN regexp_full_match(DT_SAIDA, '[0-9]{8}') THEN try_strptime(DT_SAIDA, '%Y%m%d') END AS discharged
  FROM _raw_chapters
) t
GROUP BY source_file
