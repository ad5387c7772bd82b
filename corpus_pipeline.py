"""A corpus of documents made ready for training: five stages, each of which works on what the one before it kept.

Every stage takes (spark, docs, folder) and returns a table; all but the last keep the columns of `documents`. `run`
writes each stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.language_id import UNDETERMINED, predicted_languages, train_network
from carepulse.llm.ngram_join import near_duplicate_groups
from carepulse.llm.packing import packed_sequences
from carepulse.llm.passages import without_repeated_passages
from carepulse.llm.secret_scan import without_secrets
from carepulse.llm.tokens import tokenizer_path
from carepulse.sources.tables import read_table, stored

#: Least score of a predicted language that becomes a document's label.
SURE = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns put away where no operator's column can clash with them."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("none"), *[F.col(f"`{x}`") for x in docs.columns if x not in ("doc_id", "text")]).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs again, with the number of characters brought up to date with the text."""

    def column(name: str) -> Column:
        if name == "n_chars":
            return F.length("text").cast(docs.schema[name].dataType).alias(name)
        return F.col(name) if name in ("doc_id", "text") else F.col("others")[name].alias(name)

    return packed.select(*map(column, docs.columns))


def written_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; those without any letter, empty or null go.

    Languages are learned from the labels, and a document without a label gets the predicted one if its score is at
    least SURE. Labels stay as they are; a document whose language isn't sure stays, without a label.
    """
    network = train_network(docs.select("doc_id", "text", "lang"))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predicted_languages(_packed(docs), network).where(F.col("lang_pred") != UNDETERMINED)
    label = F.coalesce(F.col("others")["lang"], F.when(F.col("score") >= SURE, F.col("lang_pred")))
    return _unpacked(found.withColumn("others", F.col("others").withField("lang", label)), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id; rows without doc_id stay.

    Rows that repeat a doc_id with another text are documents of their own: each stays or goes by its own group, so a
    doc_id can still occur more than once. Of rows with the same doc_id and text one stays.
    """
    known = _packed(docs.where("doc_id is not null")).withColumn("row_code", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(known.select(F.col("row_code").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_code"), "component_id")
    members = groups.distinct().join(known.select("doc_id", "row_code").distinct(), "row_code")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_code")).alias("first")).select("first.*")
    kept = known.join(first, ["doc_id", "row_code"], "left_semi").dropDuplicates(["doc_id", "row_code"])
    return _unpacked(kept, docs).union(docs.where("doc_id is null").select(*[f"`{x}`" for x in docs.columns]))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those of which nothing is left go."""
    found = without_repeated_passages(_packed(docs)).where("n_removed = 0 or n_removed < n_words")
    return _unpacked(found.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))), docs)


def masked_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    return _unpacked(without_secrets(_packed(docs)), docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packed_sequences(docs, tokenizer_path())


STAGES = [
    ("language ID", written_language),
    ("near duplicates", one_of_each_group),
    ("substring dedup", without_repeats),
    ("secret scan", masked_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
