SELECT
  source_file,
  count(*) AS admissions,
  count(span) AS dated,
  count(*) FILTER (WHERE abs(stay_days - span) > 0) AS disagreeing,
  CASE WHEN count(span) > 0
    THEN ((20000 * count(*) FILTER (WHERE abs(stay_days - span) > 0) + count(span)) // (2 * count(span))) / 10000
  END AS disagreeing_share,
  max(abs(stay_days - span)) AS max_gap_days
FROM (
  SELECT
    source_file,
    CASE WHEN regexp_full_match(DIAS_PERM, '-?[0-9]+') THEN TRY_CAST(DIAS_PERM AS INTEGER) END AS stay_days,
    CASE WHEN regexp_full_match(VAL_TOT, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(VAL_TOT AS DOUBLE) END AS amount,
    datediff(
      'day',
      CASE WHEN regexp_full_match(DT_INTER, '[0-9]{8}') THEN CAST(try_strptime(DT_INTER, '%Y%m%d') AS DATE) END,
      CASE WHEN regexp_full_match(DT_SAIDA, '[0-9]{8}') THEN CAST(try_strptime(DT_SAIDA, '%Y%m%d') AS DATE) END
    ) AS span
  FROM raw_admissions
  WHERE upper(substr(source_file, 1, 2)) = 'RD'
    AND substr(UF_ZI, 1, 2) = '35'
    AND ANO_CMPT = '2024'
    AND MES_CMPT IN ('02', '06', '08', '12')
) t
WHERE stay_days >= 0 AND amount >= 0
GROUP BY source_file
