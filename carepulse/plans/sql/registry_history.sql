-- needs: _registry_pages
WITH records AS (
  SELECT fetched_at, crawl_id, page_no, i AS position, recs[i] AS r
  FROM _registry_pages JOIN registry_pages USING (crawl_id, page_no), range(1, coalesce(len(recs), 0) + 1) AS t(i)
  WHERE recs[i].codigo_cnes IS NOT NULL
), entries AS (
  SELECT r.codigo_cnes AS facility_id, r.nome_fantasia AS trade_name, r.codigo_municipio AS municipality_id,
    r.bairro_estabelecimento AS district, r.estabelecimento_possui_atendimento_hospitalar AS has_inpatient_care,
    r.estabelecimento_possui_centro_cirurgico AS has_surgery, r.latitude_estabelecimento_decimo_grau AS latitude,
    r.longitude_estabelecimento_decimo_grau AS longitude, fetched_at,
    row_number() OVER (PARTITION BY r.codigo_cnes ORDER BY fetched_at, crawl_id, page_no, position) AS place
  FROM records
), starts AS (
  SELECT b.*
  FROM entries b LEFT JOIN entries a ON a.facility_id = b.facility_id AND a.place = b.place - 1
  WHERE a.place IS NULL OR a.trade_name IS DISTINCT FROM b.trade_name OR a.municipality_id IS DISTINCT FROM b.municipality_id
    OR a.district IS DISTINCT FROM b.district OR a.has_inpatient_care IS DISTINCT FROM b.has_inpatient_care
    OR a.has_surgery IS DISTINCT FROM b.has_surgery OR a.latitude IS DISTINCT FROM b.latitude
    OR a.longitude IS DISTINCT FROM b.longitude
)
SELECT facility_id, CAST(row_number() OVER later AS INTEGER) AS version, trade_name, municipality_id, district,
  has_inpatient_care, has_surgery, latitude, longitude, fetched_at AS valid_from, lead(fetched_at) OVER later AS valid_to
FROM starts
WINDOW later AS (PARTITION BY facility_id ORDER BY place)
