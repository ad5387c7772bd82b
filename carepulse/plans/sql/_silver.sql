-- needs: ingest_admissions, _code_chapters
SELECT *
FROM (
  SELECT
    CASE WHEN regexp_full_match(CNES, '-?[0-9]+') THEN TRY_CAST(CNES AS INTEGER) END AS facility_id,
    CASE WHEN regexp_full_match(MUNIC_RES, '-?[0-9]+') THEN TRY_CAST(MUNIC_RES AS INTEGER) END
      AS residence_municipality_id,
    CASE WHEN regexp_full_match(MUNIC_MOV, '-?[0-9]+') THEN TRY_CAST(MUNIC_MOV AS INTEGER) END AS municipality_id,
    CASE WHEN regexp_full_match(DT_INTER, '[0-9]{8}') THEN CAST(try_strptime(DT_INTER, '%Y%m%d') AS DATE) END
      AS admitted_on,
    CASE WHEN regexp_full_match(DT_SAIDA, '[0-9]{8}') THEN CAST(try_strptime(DT_SAIDA, '%Y%m%d') AS DATE) END
      AS discharged_on,
    CASE WHEN regexp_full_match(DIAS_PERM, '-?[0-9]+') THEN TRY_CAST(DIAS_PERM AS INTEGER) END AS stay_days,
    CASE WHEN regexp_full_match(VAL_TOT, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(VAL_TOT AS DOUBLE) END AS amount,
    CASE WHEN regexp_full_match(VAL_TOT, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(VAL_TOT AS DECIMAL(38, 6)) END
      AS amount_exact,
    CASE WHEN regexp_full_match(IDADE, '-?[0-9]+') THEN TRY_CAST(IDADE AS INTEGER) END AS age,
    CASE SEXO WHEN '1' THEN 'Masculino' WHEN '3' THEN 'Feminino' ELSE 'Ignorado' END AS sex,
    DIAG_PRINC AS diagnosis,
    c.chapter,
    ANO_CMPT AS period_year,
    MES_CMPT AS period_month
  FROM ingest_admissions
  JOIN _code_chapters c ON DIAG_PRINC IS NOT DISTINCT FROM c.code
) t
WHERE stay_days >= 0 AND amount >= 0
