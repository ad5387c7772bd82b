-- needs: _registry_pages
SELECT crawl_id, page_no, CAST(i - 1 AS INTEGER) AS position, recs[i].codigo_cnes AS codigo_cnes,
       recs[i].codigo_uf AS codigo_uf, recs[i].codigo_municipio AS codigo_municipio,
       recs[i].nome_fantasia AS nome_fantasia, recs[i].bairro_estabelecimento AS bairro_estabelecimento,
       recs[i].latitude_estabelecimento_decimo_grau AS latitude_estabelecimento_decimo_grau,
       recs[i].longitude_estabelecimento_decimo_grau AS longitude_estabelecimento_decimo_grau,
       recs[i].natureza_organizacao.codigo AS natureza_codigo
FROM _registry_pages, range(1, coalesce(len(recs), 0) + 1) AS t(i)
WHERE recs[i] IS NOT NULL
