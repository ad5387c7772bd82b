-- needs: _registry_pages
SELECT crawl_id, r.codigo_cnes, r.codigo_municipio, r.nome_fantasia, r.bairro_estabelecimento,
       r.estabelecimento_possui_atendimento_hospitalar, r.estabelecimento_possui_centro_cirurgico,
       r.latitude_estabelecimento_decimo_grau, r.longitude_estabelecimento_decimo_grau
FROM (
  SELECT *,
    coalesce(max(CAST(stop AS INTEGER)) OVER (PARTITION BY crawl_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stopped_before,
    coalesce(sum(n_state) OVER (PARTITION BY crawl_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS kept_before
  FROM (
    SELECT *, (n = 0 OR (prev_first IS NOT NULL AND first_rec IS NOT DISTINCT FROM prev_first)) AS stop
    FROM (
      SELECT crawl_id, page_no, recs, coalesce(len(recs), 0) AS n,
             coalesce(len(list_filter(recs, lambda x: x.codigo_uf = 35)), 0) AS n_state,
             recs[1] AS first_rec,
             lag(recs[1]) OVER (PARTITION BY crawl_id ORDER BY page_no) AS prev_first,
             row_number() OVER (PARTITION BY crawl_id ORDER BY page_no) AS seq
      FROM _registry_pages
    ) s
    WHERE seq <= 100
  ) f
) w, unnest(recs) AS u(r)
WHERE NOT stop AND stopped_before = 0 AND kept_before < 300 AND r.codigo_uf = 35
