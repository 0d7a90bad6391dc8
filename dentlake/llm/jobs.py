"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dentlake.llm import (
    bpe, conversations, decontaminate, html_text, language, lexical, line_dedup, nearest, passages, personal_data, repeats, simhash, token_counts,
)
from dentlake.session import checkpointed

#: Rank file in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


#: Rows that Python workers get at a time; whole texts are long.
BATCH_ROWS = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python a few at a time, so that batches stay small.

    Sets ``spark.sql.execution.arrow.maxRecordsPerBatch`` for the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(spark: SparkSession) -> bpe.Tokenizer:
    use_small_batches(spark)
    return bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    docs = table(spark, tables_dir, "documents").select("doc_id", tokenizer(spark).round_trip(F.col("text")).alias("t"))
    return docs.select(
        "doc_id",
        (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("t.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens of the corpus under every context limit at which they change."""
    docs = table(spark, tables_dir, "documents").select(tokenizer(spark).count(F.col("text")).alias("n"))
    return token_counts.totals_by_limit(checkpointed(token_counts.length_histogram(docs, F.col("n"))))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and which items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, "text", table(spark, tables_dir, "benchmark"), "item_id", "text")
    items, n_hit = F.col("hits.items"), decontaminate.hit_words(F.col("hits"))
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    A document is held out if the CRC-32 of its id, modulo 3, is 1.
    """
    docs = table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = language.train(language.training_words(docs.where(~held_out), "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)


def group_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the first document of its group."""
    docs = table(spark, tables_dir, "documents").select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint"))
    found = simhash.near_groups(docs, "doc_id", "fingerprint")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, "doc_id", "text")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages")
    weights = html_text.learn(html_text.sample_pages(pages, "html"))
    found = pages.select("page_id", "url", html_text.extract_text(F.col("html"), weights).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that recurs in the documents, with the first document that has it."""
    return passages.repeated_passages(table(spark, tables_dir, "documents"), "doc_id", "text")


def drop_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, what is left without byte strings that occur more than once."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    docs = repeats.drop_repeated_strings(table(spark, tables_dir, "documents").select("doc_id", "text", n_bytes), "doc_id", "text")
    return docs.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.col("n_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    found = lexical.search(table(spark, tables_dir, "documents"), "doc_id", "text", table(spark, tables_dir, "benchmark"), "item_id", "text")
    return found.select("item_id", "rank", "doc_id", "score")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults, cheapest edits and the digest of the repaired text of each conversation."""
    use_small_batches(rows.sparkSession)
    return conversations.summarise(conversations.repair(rows, "conv_id", "turn", "role", "text"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers of persons in every document: how many have a strict form, and all spans."""
    found = personal_data.find(table(spark, tables_dir, "documents"), "doc_id", "text")
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.in_order(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        personal_data.in_order(F.concat("known", "found")).alias("spans"),
        F.size("found").cast("long").alias("n_found"),
    )
