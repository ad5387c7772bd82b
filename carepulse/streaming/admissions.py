"""Structured Streaming jobs over a folder where admission files land.

Both jobs read the landing folder as a file stream, so each new file is new
data, and keep their progress in a checkpoint folder: a restarted job picks
up after the last committed micro-batch, with no file lost or counted twice.

``stream_bronze`` appends the scoped rows of each arrival to the bronze
table through the Parquet file sink, whose commit log makes every batch
land exactly once. ``stream_chapter_month_counts`` keeps the admission count
per chapter and competence month in the streaming state store; the groups
are bounded (chapters x months), so no watermark is needed and a late row
simply updates its month. After each micro-batch the complete count table
is written over the previous snapshot, which makes a replayed batch
harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import bronze, gold, silver
from carepulse.operators.bronze import DEFAULT_SCOPE, Scope
from carepulse.sources.tables import ADMISSION_COLUMNS, align_columns


#: Files taken up by one micro-batch; a backlog of years of monthly files is a few batches.
FILES_PER_BATCH = 1000


def _arrivals(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    """The landing folder as a stream of files, with the landed files' schema."""
    schema = spark.read.parquet(landing).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def stream_bronze(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    checkpoint: str,
    scope: Scope = DEFAULT_SCOPE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the scoped rows of every file landed so far to the bronze table; return the table."""
    stream = _arrivals(spark, landing, files_per_batch)
    scoped = align_columns(bronze.scope_admissions(stream, scope), ADMISSION_COLUMNS)
    query = (
        scoped.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(bronze_path)
    )
    query.awaitTermination()
    return spark.read.parquet(bronze_path).select(*ADMISSION_COLUMNS)


def stream_chapter_month_counts(
    spark: SparkSession,
    landing: str,
    counts_path: str,
    checkpoint: str,
    scope: Scope = DEFAULT_SCOPE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain admissions per chapter and competence month over every file landed so far."""
    stream = _arrivals(spark, landing, files_per_batch)
    valid = silver.silver_admissions(align_columns(bronze.scope_admissions(stream, scope), ADMISSION_COLUMNS))
    counts = valid.groupBy("chapter", "period_year", "period_month").agg(F.count(F.lit(1)).alias("admissions"))

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.select("chapter", "period_year", "period_month", "admissions", gold.year_month()).write.mode(
            "overwrite"
        ).parquet(counts_path)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(snapshot)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(counts_path)
