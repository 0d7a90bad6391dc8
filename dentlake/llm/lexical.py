"""Ranked lexical search: the documents that fit each of a set of queries best.

A term weighs more the fewer documents have it, and counts less and less the
more often a document repeats it, long documents less than short ones.

Documents are searched in segments, which bounds memory.  Each segment has a
posting list for every term that the queries use, and the documents of a long
list are put into blocks of similar documents.  A block's summary holds, for
every term, the greatest share that any of its documents has.  So the summary's
score for a query is no less than that of any document in the block, and a block
is skipped only if even that score cannot enter the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dentlake.llm.decontaminate import words
from dentlake.session import scratch_path

TOP = 20
#: Bytes of queries that are searched together; more queries take several passes.
QUERY_BYTES = 1 << 18
#: Entries (a term in a document) of one segment; a segment has one document at least.
SEGMENT_ENTRIES = 1 << 18
#: Documents of a block, on average.
BLOCK = 32
#: One document in so many is searched first, for scores that the results reach at least.
FIRST_SHARE = 64

_COUNTS = "struct<n: bigint, terms: array<int>, times: array<int>>"
_NO_ID = -(1 << 63)


def count_terms(texts: Iterable[bytes | None], numbers: dict[bytes, int]) -> pa.StructArray:
    """For each text: its number of terms and, of those in ``numbers``, how often each occurs."""
    sizes, terms, times, ends = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
    for text in texts:
        found = words(text)
        known = np.fromiter(map(numbers.get, found, repeat(-1)), np.int64, len(found))
        distinct, counts = np.unique(known[known >= 0], return_counts=True)
        sizes.append(len(found))
        terms.append(distinct)
        times.append(counts)
        ends.append(ends[-1] + len(distinct))
    lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(part), pa.int32())) for part in (terms, times)]
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n", "terms", "times"])


def term_counts(text: Column, numbers: Broadcast) -> Column:
    """``count_terms`` as a column function."""

    @F.arrow_udf(_COUNTS)
    def counted(texts: pa.Array) -> pa.Array:
        return count_terms((t.as_py() for t in texts), numbers.value)

    return counted.asNondeterministic()(text.cast("binary"))


@dataclass
class Corpus:
    """What scores depend on besides the document: counts over all documents with terms."""

    documents: int
    terms: int

    def weight(self, having: int) -> int:
        """Of a term that ``having`` documents have."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * having + 1)))

    def shares(self, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term counts that occurs ``times`` times in a document of ``sizes`` terms."""
        length = 75 + 25 * sizes * self.documents // max(1, self.terms)
        return 1_000_000_000 * times // (1000 * times + 12 * length)


class Segment:
    """Some documents with an index in blocks.  Each document has a term at least."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, shares: np.ndarray, weights: np.ndarray):
        self.ids, self.sizes, self.terms, self.shares = ids, sizes, terms, shares
        self.starts = np.cumsum(sizes) - sizes
        order = np.argsort(terms, kind="stable")
        self.listed = np.repeat(np.arange(len(ids)), sizes)[order]
        self.list_starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.greatest = np.zeros(len(weights), np.int64)
        present = np.flatnonzero(np.diff(self.list_starts))
        self.greatest[present] = np.maximum.reduceat(shares[order], self.list_starts[present])
        # Similar documents have similar sums of random directions, one for each term.
        directions = np.random.default_rng(0).standard_normal((len(weights), 16))
        sums = np.add.reduceat(directions[terms] * (weights[terms] * shares)[:, None], self.starts)
        self.places = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of ``docs`` are, and where those of each begin among them."""
        sizes = self.sizes[docs]
        begins = np.cumsum(sizes) - sizes
        return np.repeat(self.starts[docs] - begins, sizes) + np.arange(sizes.sum()), begins

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        at, begins = self.entries(docs)
        return np.add.reduceat(self.shares[at] * weights[self.terms[at]], begins)

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The documents that have ``term``, in blocks of similar ones, and each block's summary."""
        docs = self.listed[self.list_starts[term] : self.list_starts[term + 1]]
        near = np.zeros(len(docs), np.int64)
        if len(docs) > BLOCK:
            near = (self.places[docs] @ self.places[docs[::BLOCK]].T).argmax(axis=1)
        order = np.argsort(near, kind="stable")
        docs, (_, firsts, block) = docs[order], np.unique(near[order], return_index=True, return_inverse=True)
        at, _ = self.entries(docs)
        summary = np.zeros((len(firsts), len(self.greatest)), np.int64)
        np.maximum.at(summary.reshape(-1), np.repeat(block, self.sizes[docs]) * summary.shape[1] + self.terms[at], self.shares[at])
        return np.split(docs, firsts[1:]), summary


class Search:
    """The best documents so far for each query, over any number of segments."""

    def __init__(self, queries: list[dict[int, int]], weights: np.ndarray, floors: list[int], top: int):
        self.weights, self.top = weights, top
        self.terms = [np.array(sorted(q), np.int64) for q in queries]
        self.query_weights = [np.array([q[t] * weights[t] for t in sorted(q)], np.int64) for q in queries]
        self.floors = [max(1, f) for f in floors]  # scores below this are of no use
        self.scores = [np.zeros(0, np.int64) for _ in queries]
        self.ids = [np.zeros(0, np.int64) for _ in queries]

    def read(self, segment: Segment) -> None:
        asking: dict[int, list[int]] = {}
        for q, terms in enumerate(self.terms):
            greatest = self.query_weights[q] * segment.greatest[terms]
            order = np.argsort(greatest)
            # A document that has only the terms before this place stays below the floor.
            enough = np.searchsorted(np.cumsum(greatest[order]), self.floors[q])
            for term in terms[order[enough:]].tolist():
                asking.setdefault(term, []).append(q)
        found: dict[int, list[tuple[int, np.ndarray]]] = {}
        for term, queries in asking.items():
            if segment.greatest[term]:
                blocks, summary = segment.blocks(term)
                for q in queries:
                    bounds = summary[:, self.terms[q]] @ self.query_weights[q]
                    found.setdefault(q, []).extend((int(bounds[b]), blocks[b]) for b in np.flatnonzero(bounds >= self.floors[q]))
        for q, blocks in found.items():
            self.take(segment, q, sorted(blocks, key=lambda b: -b[0]))

    def take(self, segment: Segment, q: int, blocks: list[tuple[int, np.ndarray]]) -> None:
        """Score the documents of the blocks, best bounds first, until no bound reaches the floor."""
        weights, fresh, at, width = np.zeros(len(self.weights), np.int64), np.ones(len(segment.ids), bool), 0, 1
        weights[self.terms[q]] = self.query_weights[q]
        while at < len(blocks) and blocks[at][0] >= self.floors[q]:
            docs = np.unique(np.concatenate([docs for bound, docs in blocks[at : at + width] if bound >= self.floors[q]]))
            at, width = at + width, width * 2
            docs = docs[fresh[docs]]
            if len(docs):
                fresh[docs] = False
                self.keep(q, segment.scores(docs, weights), segment.ids[docs])

    def keep(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floors[q]
        scores, ids = np.concatenate([self.scores[q], scores[good]]), np.concatenate([self.ids[q], ids[good]])
        best = np.lexsort((ids, -scores))[: self.top]
        self.scores[q], self.ids[q] = scores[best], ids[best]
        if len(best) == self.top:
            self.floors[q] = max(self.floors[q], int(self.scores[q][-1]))


def segments(batches: Iterator[pa.RecordBatch], corpus: Corpus, weights: np.ndarray) -> Iterator[Segment]:
    """The documents of a task in segments: columns id, n, terms, times."""
    for batch in batches:
        ends = batch.column("terms").offsets.to_numpy().astype(np.int64)
        ends -= ends[0]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SEGMENT_ENTRIES, side="right")) - 1)
            part = batch.slice(start, stop - start)
            sizes = np.diff(ends[start : stop + 1])
            times = part.column("times").flatten().to_numpy().astype(np.int64)
            shares = corpus.shares(times, np.repeat(part.column("n").to_numpy(), sizes))
            yield Segment(part.column("id").to_numpy(), sizes, part.column("terms").flatten().to_numpy().astype(np.int64), shares, weights)
            start = stop


def search_counted(counted: DataFrame, known: Broadcast, floors: list[int], top: int) -> DataFrame:
    """(query, id, score): for each query the best documents of every task."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, weights, queries = known.value
        search = Search(queries, weights, floors, top)
        for segment in segments(batches, corpus, weights):
            search.read(segment)
        sizes = [len(ids) for ids in search.ids]
        if sum(sizes):
            columns = [np.repeat(np.arange(len(sizes)), sizes), np.concatenate(search.ids), np.concatenate(search.scores)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "id", "score"])

    return counted.mapInArrow(best, "query bigint, id bigint, score bigint")


def first_of_each(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, doc_id: str, text: str, queries: DataFrame, query_id: str, query_text: str, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores for each query: ``query_id``,
    rank (from 1), ``doc_id`` and score, equal scores by ascending id.

    Terms are runs of ASCII letters (in lower case), digits and all non-ASCII
    characters; whole texts count, however long.  Null texts and texts without
    terms match nothing, and so do queries without terms.  Document ids are whole
    numbers; a document without an id comes before others of its score.  Repeated
    rows of ``docs`` are documents of their own, repeated rows of ``queries`` are
    one query.  Other columns are not used.

    Documents are read once for each ``QUERY_BYTES`` of queries.
    """
    spark = docs.sparkSession
    source = queries.select(F.col(query_id).alias("name"), F.col(query_text).cast("binary").alias("text")).distinct()
    passes = max(1, -(-(source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    results = []
    for number in range(passes):
        part = source.where(F.pmod(F.coalesce(F.xxhash64("text"), F.lit(0)), F.lit(passes)) == number).collect()
        numbers: dict[bytes, int] = {}
        wanted: list[dict[int, int]] = []
        for row in part:
            counts: dict[int, int] = {}
            for word in words(row.text):
                term = numbers.setdefault(word, len(numbers))
                counts[term] = counts.get(term, 0) + 1
            wanted.append(counts)

        path = scratch_path(spark, "term-counts")
        ids = F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("id")
        counted = docs.select(ids, term_counts(F.col(text), spark.sparkContext.broadcast(numbers)).alias("c"))
        counted.select("id", "c.*").where("n > 0").write.parquet(path)
        counted = spark.read.parquet(path)
        corpus = Corpus(*(v or 0 for v in counted.agg(F.count("*"), F.sum("n")).first()))
        having = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
        weights = np.array([corpus.weight(having.get(t, 0)) for t in range(len(numbers))], np.int64)
        known = spark.sparkContext.broadcast((corpus, weights, wanted))

        matching = counted.where(F.size("terms") > 0)
        some = search_counted(matching.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0), known, [0] * len(part), top)
        last = {r.query: r.score for r in first_of_each(some, top).where(F.col("rank") == top).collect()}
        best = first_of_each(search_counted(matching, known, [last.get(q, 0) for q in range(len(part))], top), top)
        names = spark.createDataFrame([(q, row.name) for q, row in enumerate(part)], f"query bigint, name {source.schema['name'].dataType.simpleString()}")
        results.append(best.join(names, "query").select(
            F.col("name").alias(query_id), "rank", F.nullif("id", F.lit(_NO_ID)).alias(doc_id), "score"
        ))
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return found
