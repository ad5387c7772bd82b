SELECT COMP, UF, MUNICIPIO, CNES, NOME_ESTABELECIMENTO, LEITOS_EXISTENTES, LEITOS_SUS, UTI_TOTAL_EXIST, UTI_TOTAL_SUS
FROM raw_beds
WHERE UF = 'SP' AND COMP IN (202402, 202406, 202408, 202412)
