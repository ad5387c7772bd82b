-- needs: ingest_beds
SELECT
  facility_id,
  min(NOME_ESTABELECIMENTO) AS facility_name,
  min(MUNICIPIO) AS municipality_name,
  CAST((2 * sum(LEITOS_EXISTENTES) + count(LEITOS_EXISTENTES)) // (2 * count(LEITOS_EXISTENTES)) AS BIGINT) AS beds,
  CAST((2 * sum(LEITOS_SUS) + count(LEITOS_SUS)) // (2 * count(LEITOS_SUS)) AS BIGINT) AS public_beds,
  CAST((2 * sum(UTI_TOTAL_EXIST) + count(UTI_TOTAL_EXIST)) // (2 * count(UTI_TOTAL_EXIST)) AS BIGINT) AS icu_beds,
  CAST((2 * sum(UTI_TOTAL_SUS) + count(UTI_TOTAL_SUS)) // (2 * count(UTI_TOTAL_SUS)) AS BIGINT) AS public_icu_beds,
  count(*) AS snapshots
FROM (
  SELECT *, CASE WHEN regexp_full_match(CNES, '[0-9]+') THEN TRY_CAST(CNES AS INTEGER) END AS facility_id
  FROM ingest_beds
) b
GROUP BY facility_id
