SELECT CAST(codigo_municipio AS INTEGER) AS municipality_id, min(nome_municipio) AS municipality_name,
       CAST(min(populacao_estimada) AS BIGINT) AS population
FROM population
GROUP BY 1
