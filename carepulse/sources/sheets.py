"""Population estimate spreadsheets read as rows of cell texts.

A sheet arrives as (sheet_id, row_no, cells). The header row and the
positions of the five needed fields are found with Spark expressions over
the exploded cells, per sheet; the data rows are then read by those
positions. Only the small layout table (one row per sheet) is brought to
the driver, to fail loudly on a sheet whose layout changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.parse import DIGITS

# Words that mark a header cell.
HEADER_WORDS = ["UF", "MUNIC", "POPULA", "NOME", "COD"]

# Spellings of each needed field in a normalized header cell.
FIELD_ALIASES = {
    "state_pos": ["UF"],
    "state_code_pos": ["COD. UF", "COD.UF", "CÓD. UF"],
    "local_code_pos": ["COD. MUNIC", "COD.MUNIC", "CÓD. MUNIC"],
    "name_pos": ["MUNICÍPIO", "MUNICIPIO", "NOME DO MUNIC"],
    "population_pos": ["POPULAÇÃO", "POPULACAO"],
}

LAYOUT_FIELDS = list(FIELD_ALIASES)


def _normalized(cell: Column) -> Column:
    """Trimmed, upper-cased, every run of white space made one space."""
    return F.trim(F.regexp_replace(F.upper(cell), r"\s+", " "))


def _headerish(cell: Column) -> Column:
    t = F.upper(F.regexp_replace(cell, r"^\s+|\s+$", ""))
    word = None
    for w in HEADER_WORDS:
        c = t.contains(w)
        word = c if word is None else word | c
    return cell.isNotNull() & (F.length(t) <= 40) & word


def sheet_layout(sheets: DataFrame, check: bool = True) -> DataFrame:
    """Header row and 1-based field positions of every sheet; fails on a missing header or field."""
    headerish = sheets.select(
        "sheet_id", "row_no", F.size(F.filter("cells", _headerish)).alias("hits")
    ).filter(F.col("hits") >= 3)
    header_rows = headerish.groupBy("sheet_id").agg(F.min("row_no").alias("header_row"))
    all_sheets = sheets.select("sheet_id").distinct()
    header = (
        sheets.join(header_rows.withColumnRenamed("header_row", "row_no"), ["sheet_id", "row_no"])
        .select("sheet_id", F.col("row_no").alias("header_row"), F.posexplode("cells").alias("pos", "cell"))
        .withColumn("norm", _normalized(F.col("cell")))
    )
    aggs = []
    for name, aliases in FIELD_ALIASES.items():
        equal = F.col("norm").isin(aliases)
        contains = None
        for a in aliases:
            c = F.col("norm").contains(a)
            contains = c if contains is None else contains | c
        aggs.append(
            F.coalesce(F.min(F.when(equal, F.col("pos") + 1)), F.min(F.when(contains, F.col("pos") + 1)))
            .cast("int")
            .alias(name)
        )
    positions = header.groupBy("sheet_id", "header_row").agg(*aggs)
    layout = all_sheets.join(positions, "sheet_id", "left").select(
        "sheet_id", F.col("header_row").cast("int").alias("header_row"), *LAYOUT_FIELDS
    )
    if check:
        _check_layout(layout)
    return layout


def _check_layout(layout: DataFrame) -> None:
    missing = None
    for name in ["header_row", *LAYOUT_FIELDS]:
        c = F.col(name).isNull()
        missing = c if missing is None else missing | c
    bad = layout.filter(missing).orderBy("sheet_id").collect()
    if bad:
        problems = []
        for row in bad:
            if row["header_row"] is None:
                problems.append(f"sheet {row['sheet_id']}: no header row")
            else:
                gone = [n for n in LAYOUT_FIELDS if row[n] is None]
                problems.append(f"sheet {row['sheet_id']}: unbound field(s) {', '.join(gone)}")
        raise ValueError("population sheet layout changed: " + "; ".join(problems))


def _cell(pos: str) -> Column:
    return F.try_element_at(F.col("cells"), F.col(pos))


def _zero_padded(name: str, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer texts are kept whole."""
    c = F.col(name)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def build_population(sheets: DataFrame, state_abbr: str = "SP") -> DataFrame:
    """The state's municipality populations from every sheet, keyed by the 6-digit municipality code."""
    layout = sheet_layout(sheets)
    rows = sheets.join(layout, "sheet_id").filter(F.col("row_no") > F.col("header_row"))
    cells = rows.select(
        "sheet_id",
        _cell("state_pos").alias("uf"),
        _cell("state_code_pos").alias("state_code"),
        _cell("local_code_pos").alias("local_code"),
        _cell("name_pos").alias("nome_municipio"),
        _cell("population_pos").alias("population"),
    )
    digits = DIGITS
    valid = cells.filter(
        (F.length("uf") == 2)
        & F.col("state_code").rlike(digits)
        & F.col("local_code").rlike(digits)
        & F.col("population").rlike(digits)
    )
    code = F.concat(_zero_padded("state_code", 2), _zero_padded("local_code", 5)).substr(1, 6)
    return valid.filter(F.col("uf") == state_abbr).select(
        "sheet_id",
        "uf",
        code.cast("long").alias("codigo_municipio"),
        "nome_municipio",
        F.col("population").cast("long").alias("populacao_estimada"),
    )
