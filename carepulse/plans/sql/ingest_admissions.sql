SELECT UF_ZI, ANO_CMPT, MES_CMPT, MUNIC_RES, MUNIC_MOV, DT_INTER, DT_SAIDA, DIAS_PERM, VAL_TOT, IDADE, SEXO,
       DIAG_PRINC, CNES
FROM raw_admissions
WHERE upper(substr(source_file, 1, 2)) = 'RD'
  AND substr(UF_ZI, 1, 2) = '35'
  AND ANO_CMPT = '2024'
  AND MES_CMPT IN ('02', '06', '08', '12')
