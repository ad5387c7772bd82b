SELECT crawl_id, page_no,
  from_json(
    CASE WHEN regexp_matches(body, '^\s*\{') THEN json_extract(body, '$.estabelecimentos') ELSE json(body) END,
    '[{"codigo_cnes": "BIGINT", "codigo_uf": "INTEGER", "codigo_municipio": "BIGINT", "nome_fantasia": "VARCHAR",
       "nome_razao_social": "VARCHAR", "bairro_estabelecimento": "VARCHAR",
       "estabelecimento_possui_atendimento_hospitalar": "INTEGER", "estabelecimento_possui_centro_cirurgico": "INTEGER",
       "latitude_estabelecimento_decimo_grau": "DOUBLE", "longitude_estabelecimento_decimo_grau": "DOUBLE",
       "natureza_organizacao": {"codigo": "VARCHAR", "descricao": "VARCHAR"}, "data_atualizacao": "VARCHAR"}]'
  ) AS recs
FROM registry_pages
