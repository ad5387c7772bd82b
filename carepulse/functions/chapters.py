"""ICD-10 chapter of a principal diagnosis code, as a Spark expression.

The chapter is decided by the code's first character (upper-cased, the
text is not trimmed) and, for C/D and H, by the number in the two characters after it (`D5` is 5).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chapter labels shown in every report (Portuguese, as published).
INFECTIOUS = "Doenças infecciosas e parasitárias"
NEOPLASMS = "Neoplasias (tumores)"
BLOOD = "Doenças do sangue e sist. imunitário"
ENDOCRINE = "Doenças endócrinas, nutricionais e metabólicas"
MENTAL = "Transtornos mentais e comportamentais"
NERVOUS = "Doenças do sistema nervoso"
EYE = "Doenças do olho e anexos"
EAR = "Doenças do ouvido"
CIRCULATORY = "Doenças do aparelho circulatório"
RESPIRATORY = "Doenças do aparelho respiratório"
DIGESTIVE = "Doenças do aparelho digestivo"
SKIN = "Doenças da pele"
MUSCULOSKELETAL = "Doenças osteomusculares"
GENITOURINARY = "Doenças do aparelho geniturinário"
PREGNANCY = "Gravidez, parto e puerpério"
PERINATAL = "Afecções do período perinatal"
CONGENITAL = "Malformações congênitas"
SYMPTOMS = "Sintomas e sinais anormais (sem diagnóstico fechado)"
INJURY = "Lesões e envenenamentos (causas externas)"
EXTERNAL = "Causas externas de morbidade/mortalidade"
CONTACT = "Contato com serviços de saúde (fatores diversos)"
SPECIAL = "Códigos para propósitos especiais"
UNCLASSIFIED = "Não classificado"

# Chapters decided by the first letter alone.
LETTER_CHAPTERS = {
    "A": INFECTIOUS,
    "B": INFECTIOUS,
    "C": NEOPLASMS,
    "E": ENDOCRINE,
    "F": MENTAL,
    "G": NERVOUS,
    "I": CIRCULATORY,
    "J": RESPIRATORY,
    "K": DIGESTIVE,
    "L": SKIN,
    "M": MUSCULOSKELETAL,
    "N": GENITOURINARY,
    "O": PREGNANCY,
    "P": PERINATAL,
    "Q": CONGENITAL,
    "R": SYMPTOMS,
    "S": INJURY,
    "T": INJURY,
    "V": EXTERNAL,
    "W": EXTERNAL,
    "X": EXTERNAL,
    "Y": EXTERNAL,
    "Z": CONTACT,
    "U": SPECIAL,
}


def chapter_of(code: Column | str) -> Column:
    """Chapter label of an ICD-10 code; 'Não classificado' when nothing matches, NULL included."""
    code = F.col(code) if isinstance(code, str) else code
    letter = F.upper(code.substr(1, 1))
    two = code.substr(2, 2)
    number = F.when(two.rlike(r"^[0-9]{1,2}\z"), two.try_cast("int"))
    expr = F.when((letter == "D") & (number <= 48), F.lit(NEOPLASMS))
    expr = expr.when((letter == "D") & (number >= 50), F.lit(BLOOD))
    expr = expr.when((letter == "H") & (number <= 59), F.lit(EYE))
    expr = expr.when((letter == "H") & (number >= 60), F.lit(EAR))
    for key, label in LETTER_CHAPTERS.items():
        expr = expr.when(letter == key, F.lit(label))
    return F.coalesce(expr, F.lit(UNCLASSIFIED))


ALL_CHAPTERS = sorted(set(LETTER_CHAPTERS.values()) | {BLOOD, EYE, EAR, UNCLASSIFIED})
