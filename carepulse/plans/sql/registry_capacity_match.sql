-- needs: facility_capacity, ingest_registry
SELECT
  count(*) FILTER (WHERE b.facility_id IS NOT NULL) AS facilities,
  count(*) FILTER (WHERE b.facility_id IS NOT NULL AND r.facility_id IS NOT NULL) AS matched_facilities,
  count(*) FILTER (WHERE b.facility_id IS NULL) AS registry_without_beds,
  coalesce(sum(b.beds), 0) AS beds,
  coalesce(sum(b.beds) FILTER (WHERE r.facility_id IS NOT NULL), 0) AS matched_beds,
  coalesce(sum(b.beds) FILTER (WHERE r.inpatient), 0) AS inpatient_beds,
  coalesce(sum(b.beds) FILTER (WHERE r.surgery), 0) AS surgery_beds,
  CASE WHEN sum(b.beds) > 0 THEN
    ((20000 * coalesce(sum(b.beds) FILTER (WHERE r.facility_id IS NOT NULL), 0) + sum(b.beds)) // (2 * sum(b.beds))) / 10000
  END AS matched_bed_share,
  CASE WHEN sum(b.beds) > 0 THEN
    ((20000 * coalesce(sum(b.beds) FILTER (WHERE r.inpatient), 0) + sum(b.beds)) // (2 * sum(b.beds))) / 10000
  END AS inpatient_bed_share,
  CASE WHEN sum(b.beds) > 0 THEN
    ((20000 * coalesce(sum(b.beds) FILTER (WHERE r.surgery), 0) + sum(b.beds)) // (2 * sum(b.beds))) / 10000
  END AS surgery_bed_share
FROM (SELECT facility_id, beds FROM facility_capacity WHERE facility_id IS NOT NULL) b
FULL OUTER JOIN (
  SELECT codigo_cnes AS facility_id,
         max(estabelecimento_possui_atendimento_hospitalar) = 1 AS inpatient,
         max(estabelecimento_possui_centro_cirurgico) = 1 AS surgery
  FROM ingest_registry
  WHERE codigo_cnes IS NOT NULL
  GROUP BY codigo_cnes
) r ON b.facility_id = r.facility_id
