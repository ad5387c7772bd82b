SELECT DISTINCT CAST(substr(CAST(codigo_ibge AS VARCHAR), 1, 6) AS INTEGER) AS municipality_id, nome AS name
FROM municipality_directory
