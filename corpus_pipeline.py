"""Preparing a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  All but the
last return the columns they are given, so that stages can be left out or run by
themselves.  ``run`` writes what each stage keeps as Parquet below the session's
checkpoint folder and starts the next stage from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dentlake.llm import decontaminate, language, line_dedup, simhash
from dentlake.llm.jobs import table, tokenizer, use_small_batches
from dentlake.session import scratch_path

#: Below this mean probability no language fits a document.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without letters go."""
    use_small_batches(spark)
    model = language.train(language.training_words(docs, "text", "lang"))
    found = docs.withColumn("__found", language.predict_language(F.col("text"), model))
    known = (F.col("__found.language") != language.UNDETERMINED) & (F.col("__found.score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier line repeats; those left blank go."""
    left = line_dedup.drop_repeated_lines(docs, "doc_id", "text", "__removed")
    return with_length(left.where(r"__removed = 0 OR text RLIKE '\\S'").select(docs.columns))


def keep_one_of_near_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    use_small_batches(spark)
    marked = docs.select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint"))
    firsts = simhash.near_groups(marked, "doc_id", "fingerprint").where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; those that are mostly such passages go."""
    items = table(spark, tables_dir, "benchmark")
    return with_length(decontaminate.remove_passages(docs, "text", items, "item_id", "text").select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's packed token ids (little-endian, four bytes each) and their number."""
    ids = docs.select("doc_id", tokenizer(spark).encode(F.col("text")).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of characters that the text has now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known languages", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near documents", keep_one_of_near_documents),
    ("benchmark passages", remove_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.mode("errorifexists").parquet(path)
        docs = spark.read.parquet(path)
    return docs
