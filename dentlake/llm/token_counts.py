"""How many tokens a corpus holds under every context limit.

Documents are counted by their exact encoded length.  Sums over all greater
lengths then tell, for any limit, how many documents exceed it and how many
tokens remain when documents are cut there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lengths that one window task sums up; the blocks' totals are summed apart.
BLOCK = 4096


def length_histogram(docs: DataFrame, n_tokens: Column) -> DataFrame:
    """(n_tokens, n_docs): documents of each exact length."""
    return docs.groupBy(n_tokens.alias("n_tokens")).agg(F.count("*").alias("n_docs"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """For each length in the histogram, taken as the context limit:

    docs_at_most, docs_longer: documents that fit, and that are cut;
    tokens_at_most: tokens of the documents that fit;
    tokens_kept: tokens left when longer documents are cut at the limit;
    quantile: share of documents that fit.

    Between two of these limits docs_longer stays, and tokens_kept grows by
    docs_longer a token.  An empty histogram gives no rows.
    """
    block = F.floor(F.col("n_tokens") / BLOCK)
    rows = histogram.withColumn("block", block).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    blocks = rows.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum("tokens").alias("block_tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("block_docs").over(whole).alias("docs"),
        F.sum("block_tokens").over(whole).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs_longer = F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_longer = F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))
    return (
        rows.join(blocks, "block")
        .withColumns({"docs_longer": docs_longer, "tokens_at_most": F.col("all_tokens") - tokens_longer})
        .select(
            "n_tokens",
            "n_docs",
            (F.col("docs") - F.col("docs_longer")).alias("docs_at_most"),
            "docs_longer",
            "tokens_at_most",
            (F.col("tokens_at_most") + F.col("n_tokens") * F.col("docs_longer")).alias("tokens_kept"),
            ((F.col("docs") - F.col("docs_longer")) / F.col("docs")).alias("quantile"),
        )
    )
