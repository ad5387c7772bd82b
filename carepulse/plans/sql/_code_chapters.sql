SELECT code, coalesce(min(label), 'Não classificado') AS chapter
FROM (
  SELECT DISTINCT DIAG_PRINC AS code, upper(substr(DIAG_PRINC, 1, 1)) AS letter,
    CASE WHEN regexp_full_match(substr(DIAG_PRINC, 2, 2), '[0-9]{1,2}') THEN CAST(substr(DIAG_PRINC, 2, 2) AS INTEGER) END AS number
  FROM raw_admissions
) codes
LEFT JOIN (
  -- ICD-10 chapters: first letters, the range of numbers after them where it matters, label
  VALUES
    ('AB', NULL, NULL, 'Doenças infecciosas e parasitárias'),
    ('C', NULL, NULL, 'Neoplasias (tumores)'),
    ('D', 0, 48, 'Neoplasias (tumores)'),
    ('D', 50, 99, 'Doenças do sangue e sist. imunitário'),
    ('E', NULL, NULL, 'Doenças endócrinas, nutricionais e metabólicas'),
    ('F', NULL, NULL, 'Transtornos mentais e comportamentais'),
    ('G', NULL, NULL, 'Doenças do sistema nervoso'),
    ('H', 0, 59, 'Doenças do olho e anexos'),
    ('H', 60, 99, 'Doenças do ouvido'),
    ('I', NULL, NULL, 'Doenças do aparelho circulatório'),
    ('J', NULL, NULL, 'Doenças do aparelho respiratório'),
    ('K', NULL, NULL, 'Doenças do aparelho digestivo'),
    ('L', NULL, NULL, 'Doenças da pele'),
    ('M', NULL, NULL, 'Doenças osteomusculares'),
    ('N', NULL, NULL, 'Doenças do aparelho geniturinário'),
    ('O', NULL, NULL, 'Gravidez, parto e puerpério'),
    ('P', NULL, NULL, 'Afecções do período perinatal'),
    ('Q', NULL, NULL, 'Malformações congênitas'),
    ('R', NULL, NULL, 'Sintomas e sinais anormais (sem diagnóstico fechado)'),
    ('ST', NULL, NULL, 'Lesões e envenenamentos (causas externas)'),
    ('VWXY', NULL, NULL, 'Causas externas de morbidade/mortalidade'),
    ('Z', NULL, NULL, 'Contato com serviços de saúde (fatores diversos)'),
    ('U', NULL, NULL, 'Códigos para propósitos especiais')
) chapters(letters, low, high, label)
  ON letter <> '' AND contains(letters, letter) AND (low IS NULL OR number BETWEEN low AND high)
GROUP BY code
