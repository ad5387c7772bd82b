"""Readers for the landed tables and helpers that bind columns by name."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

#: Partitions that a task may write at once. Up to so many it needs no order; rows of further ones are sorted in memory.
OPEN_PARTITIONS = 32

# The admission record fields carried from the landed files into bronze.
ADMISSION_COLUMNS = [
    "UF_ZI",
    "ANO_CMPT",
    "MES_CMPT",
    "MUNIC_RES",
    "MUNIC_MOV",
    "DT_INTER",
    "DT_SAIDA",
    "DIAS_PERM",
    "VAL_TOT",
    "IDADE",
    "SEXO",
    "DIAG_PRINC",
    "CNES",
]

# The bed snapshot fields carried into bronze, with their types.
BED_COLUMNS = {
    "COMP": "int",
    "UF": "string",
    "MUNICIPIO": "string",
    "CNES": "string",
    "NOME_ESTABELECIMENTO": "string",
    "LEITOS_EXISTENTES": "int",
    "LEITOS_SUS": "int",
    "UTI_TOTAL_EXIST": "int",
    "UTI_TOTAL_SUS": "int",
}


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table by name."""
    return spark.read.parquet(table_path(root, name))


def table_exists(root: str, name: str) -> bool:
    return os.path.exists(table_path(root, name))


def align_columns(df: DataFrame, columns: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` by name in that order; a column the extract lacks becomes NULL."""
    have = {c.lower(): c for c in df.columns}
    out = []
    for name in columns:
        dtype = (types or {}).get(name, "string")
        if name in df.columns:
            out.append(F.col(f"`{name}`").cast(dtype).alias(name))
        elif name.lower() in have:
            out.append(F.col(f"`{have[name.lower()]}`").cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail with a clear message when a headed source lacks a needed column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing column(s) {', '.join(missing)}")


def workspace(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints: the session's ``spark.checkpoint.dir``.

    On a local-mode session where it is unset, a fresh folder is made and set
    on the session; a cluster session without it is an error, since a
    machine-local folder is not visible to the executors. The folder is also
    made the checkpoint folder of ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="carepulse-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def write_partitioned(spark: SparkSession, writer: DataFrameWriter, keys: list[str], path: str) -> None:
    """Write Parquet files partitioned by `keys`, in memory that doesn't grow with a task's rows.

    By default Spark sorts all rows of a task by partition before it writes them.
    """
    limit = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(limit)
    spark.conf.set(limit, str(OPEN_PARTITIONS))
    try:
        writer.partitionBy(*keys).parquet(path)
    finally:
        spark.conf.set(limit, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    Later steps then start from the files: the plan is cut, nothing is computed twice, and the loss of an executor
    costs only the tasks that were running on it. The table is dropped when the application ends.
    """
    spark = df.sparkSession
    path = f"{workspace(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def scan_parquet_files(spark: SparkSession, paths: list[str], schema=None) -> DataFrame:
    """Many landed extracts read as one table, columns aligned by name.

    With a schema, every file is read through it and a column a file lacks is
    NULL; without one, the file schemas are merged by name.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", True)
    return reader.parquet(*paths)


def union_by_name(frames: list[DataFrame], types: dict[str, str] | None = None) -> DataFrame:
    """Bag union of extracts whose columns differ; a missing column is NULL.

    ``types`` casts named columns first, for extracts whose types drifted
    (which a merged-schema scan cannot reconcile).
    """
    if not frames:
        raise ValueError("nothing to union")
    cast = []
    for df in frames:
        for name, dtype in (types or {}).items():
            if name in df.columns:
                df = df.withColumn(name, F.col(f"`{name}`").cast(dtype))
        cast.append(df)
    out = cast[0]
    for df in cast[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def scan_file_family(spark: SparkSession, folder: str, prefix: str = "RD") -> tuple[DataFrame, DataFrame]:
    """Landed Parquet files of one family (file-name prefix in any case) and a report of all families.

    Returns (rows of the kept files with their ``source_file`` name, one row per
    2-letter family found with its file count and whether it is kept). Fails
    when no file of the family is present.
    """
    pattern = "".join(f"[{c.upper()}{c.lower()}]" for c in prefix) + "*"
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder).select("path")
    names = listing.select(F.element_at(F.split("path", "/"), -1).alias("name"))
    report = names.groupBy(F.upper(F.col("name").substr(1, 2)).alias("family")).agg(
        F.count(F.lit(1)).alias("files")
    ).withColumn("kept", F.col("family") == prefix.upper())
    if report.filter("kept").limit(1).count() == 0:
        raise ValueError(f"no file of family {prefix!r} under {folder}")
    rows = spark.read.option("pathGlobFilter", pattern).parquet(folder).withColumn(
        "source_file", F.element_at(F.split(F.input_file_name(), "/"), -1)
    )
    return rows, report


# The national bed file is published in Latin-1 (Spark's charset name).
BED_FILE_ENCODING = "ISO-8859-1"


def read_bed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The national bed snapshot file: a headed Latin-1 CSV bound by header name.

    The bed fields get their declared types, so facility codes keep their leading zeros; a malformed number is NULL and
    any other column stays text.
    """
    rows = spark.read.option("header", True).option("encoding", BED_FILE_ENCODING).csv(path)
    return rows.withColumns({c: F.col(c).try_cast(kind) for c, kind in BED_COLUMNS.items() if c in rows.columns})


def read_dimension_csv(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A headed dimension CSV read with its declared columns; None when the file is absent.

    Only a missing path is tolerated; any other error propagates.
    """
    from pyspark.errors import AnalysisException

    try:
        df = spark.read.option("header", True).option("enforceSchema", False).schema(schema).csv(path)
        df.schema
        return df
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND":
            return None
        raise
