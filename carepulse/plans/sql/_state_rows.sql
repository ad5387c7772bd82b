-- needs: _code_chapters
SELECT raw_admissions.*, chapter,
  CASE WHEN regexp_full_match(CNES, '-?[0-9]+') THEN TRY_CAST(CNES AS INTEGER) END AS facility_id,
  CASE WHEN regexp_full_match(MUNIC_MOV, '-?[0-9]+') THEN TRY_CAST(MUNIC_MOV AS INTEGER) END AS municipality_id,
  CASE WHEN regexp_full_match(DT_INTER, '[0-9]{8}') THEN CAST(try_strptime(DT_INTER, '%Y%m%d') AS DATE) END AS admitted_on,
  CASE WHEN regexp_full_match(DT_SAIDA, '[0-9]{8}') THEN CAST(try_strptime(DT_SAIDA, '%Y%m%d') AS DATE) END AS discharged_on,
  CASE WHEN regexp_full_match(DIAS_PERM, '-?[0-9]+') THEN TRY_CAST(DIAS_PERM AS INTEGER) END AS stay_days,
  CASE WHEN regexp_full_match(VAL_TOT, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(VAL_TOT AS DECIMAL(38, 6)) END AS amount
FROM raw_admissions
JOIN _code_chapters c ON DIAG_PRINC IS NOT DISTINCT FROM c.code
WHERE upper(substr(source_file, 1, 2)) = 'RD' AND substr(UF_ZI, 1, 2) = '35'
