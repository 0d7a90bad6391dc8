"""Passages that recur, exactly or nearly, in the same or other documents.

Texts are cut into pieces where their words say so, whatever their line breaks:
before a run of words whose hash is the least around it.  So a passage is cut in
the same places wherever it stands, but for its edges.

* Short pieces find what recurs exactly.
* Paragraphs, about ten times as long, find what recurs with changes.  They are
  compared by their sets of five-word shingles: MinHash values are taken in bands,
  and paragraphs that agree in a whole band are compared exactly.  With 6 bands of
  2 values, of pairs with a Jaccard similarity of 0.8 over 99.7 % share a band, of
  pairs with 0.9 all but one in twenty thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dentlake.llm.components import connected_components
from dentlake.llm.groups import whole_groups
from dentlake.llm.repeats import window_least
from dentlake.session import checkpointed, scratch_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_VALUES = 6, 2
#: Words on either side of a cut that have no lesser hash.
PIECE_REACH, PARAGRAPH_REACH = 4, 40
#: Shorter passages recur by chance, and stay.
MIN_WORDS = 16
#: Words whose hash decides on a cut.
CUT_WORDS = 3

_RNG = np.random.default_rng(11)
_TIMES, _PLUS = _RNG.integers(1, 1 << 62, (2, BANDS * BAND_VALUES, 1), dtype="u8") | np.uint64(1)
#: Shingles whose values are computed at a time.
_PART = 1 << 14


_ODD = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 32) - 1)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * _ODD
    return hashes ^ hashes >> np.uint64(29)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word, in lower case."""
    words = (text or "").lower().encode("utf-8", "replace").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; of all words, if there are fewer."""
    size = min(size, len(words))
    hashes = np.zeros(len(words) - size + 1, "u8")
    for i in range(size):
        hashes = hashes * _ODD + words[i : i + len(hashes)]
    return mixed(hashes)


def cut_places(words: np.ndarray, reach: int) -> np.ndarray:
    """The first word of every piece."""
    hashes = run_hashes(words, CUT_WORDS) & ~_PLACE | np.arange(max(1, len(words) - CUT_WORDS + 1), dtype="u8")
    padded = np.concatenate([np.full(reach, np.iinfo("u8").max), hashes, np.full(reach, np.iinfo("u8").max)])
    cuts = np.flatnonzero(window_least(padded, 2 * reach + 1) == hashes)
    return np.concatenate([[0], cuts[cuts > 0]])


def named_pieces(words: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and a hash of each piece."""
    starts = cut_places(words, reach)
    sizes = np.diff(np.append(starts, len(words)))
    place = np.arange(len(words)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.concatenate([np.ones(1, "u8"), np.full(int(sizes.max()) - 1, _ODD)]))
    return starts, sizes, mixed(np.add.reduceat(words * powers[place], starts) + sizes.astype("u8")).view("i8")


def bands(hashes: np.ndarray) -> np.ndarray:
    """A key for each band of MinHash values."""
    least = np.full(BANDS * BAND_VALUES, np.iinfo("u8").max, "u8")
    for i in range(0, len(hashes), _PART):
        values = hashes[i : i + _PART].astype("u8") * _TIMES + _PLUS
        least = np.minimum(least, (values >> np.uint64(20)).min(1))
    keys = np.arange(BANDS, dtype="u8")
    for value in least.reshape(BANDS, BAND_VALUES).T:
        keys = (keys ^ value) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view("i8")


_PIECES = "array<struct<word: int, n_words: int, name: bigint, again: boolean>>"
_PARAGRAPHS = "array<struct<word: int, n_words: int, name: bigint, bands: array<bigint>, shingles: binary>>"


def _lists(sizes: list[int], columns: dict[str, pa.Array]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def cut_texts(texts: list[str | None]) -> pa.StructArray:
    """The pieces and the paragraphs (of at least MIN_WORDS words) of each text.  Pieces tell
    whether the text has them ``again``.  Paragraphs have their band keys and
    their different shingles, as sorted 32-bit hashes."""
    found: tuple[list, list] = ([], [])
    keys, sets, again, sizes = [], [], [np.zeros(0, bool)], ([], [])
    for text in texts:
        words = word_hashes(text)
        for kind, reach in enumerate((PIECE_REACH, PARAGRAPH_REACH)):
            parts = np.stack(named_pieces(words, reach) if len(words) else (np.zeros(0, "i8"),) * 3, 1)
            found[kind].append(parts if kind == 0 else parts[parts[:, 1] >= MIN_WORDS])
            sizes[kind].append(len(found[kind][-1]))
        again.append(np.ones(sizes[0][-1], bool))
        again[-1][np.unique(found[0][-1][:, 2], return_index=True)[1]] = False
        runs = (run_hashes(words, SHINGLE_WORDS) >> np.uint64(32)).astype("u4") if len(words) else words
        for start, n, _ in found[1][-1].tolist():
            own = np.unique(runs[start : start + n - SHINGLE_WORDS + 1])
            keys.append(bands(own))
            sets.append(own.tobytes())
    columns = []
    for rows in found:
        word, n_words, name = np.concatenate([np.zeros((0, 3), "i8"), *rows]).T
        columns.append({"word": pa.array(word, pa.int32()), "n_words": pa.array(n_words, pa.int32()), "name": pa.array(name, pa.int64())})
    columns[0]["again"] = pa.array(np.concatenate(again))
    flat = pa.array(np.concatenate([np.zeros(0, "i8"), *keys]))
    columns[1]["bands"] = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), flat)
    columns[1]["shingles"] = pa.array(sets, pa.binary())
    return pa.StructArray.from_arrays([_lists(s, c) for s, c in zip(sizes, columns)], ["pieces", "paragraphs"])


def _cut(text: Column) -> Column:
    @F.arrow_udf(f"struct<pieces: {_PIECES}, paragraphs: {_PARAGRAPHS}>")
    def cut(texts: pa.Array) -> pa.Array:
        parts = [cut_texts(texts.slice(i, 256).to_pylist()) for i in range(0, len(texts), 256)]
        return pa.concat_arrays(parts or [cut_texts([])])

    return cut.asNondeterministic()(text)


def near_links(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links, at most one a set, that join what chains of similar sets join."""
    links, left = [], np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    while len(left) > 1:
        first, left = left[0], left[1:]
        waiting = [first]
        while waiting and len(left):
            one = sets[waiting.pop()]
            flat = np.concatenate([sets[i] for i in left])
            place = np.minimum(np.searchsorted(one, flat), len(one) - 1)
            starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
            common = np.add.reduceat(one[place] == flat, starts, dtype="i8")
            near = common >= similarity * (len(one) + sizes[left] - common)
            waiting += list(left[near])
            links += [(first, i) for i in left[near]]
            left = left[~near]
    return links


def _compare_in_bands(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "band"):
            names, packed, links = table.column("paragraph").to_numpy(), table.column("shingles"), []
            for start, end in zip(starts, starts[1:]):
                if end - start > 1:
                    sets = [np.frombuffer(p, "u4") for p in packed.slice(start, end - start).to_pylist()]
                    links += [(start + a, start + b) for a, b in near_links(sets, similarity)]
            a, b = np.array(links, "i8").reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(names[a]), pa.array(names[b])], ["a", "b"])

    return compare


def near_paragraphs(paragraphs: DataFrame, similarity: float) -> DataFrame:
    """(id, word, n_words, first_id, removed) of paragraphs that others are like.

    Chains of similar ones form a group, of which the first one stays.
    """
    banded = paragraphs.select("name", F.explode("bands").alias("band"))
    part = F.col("name").bitwiseAND((1 << 31) - 1).cast("int")  # enough to tell names apart
    shared = checkpointed(banded.groupBy("band").agg(F.min(part).alias("a"), F.max(part).alias("b")).where("a != b").select("band"))
    able = checkpointed(banded.join(shared, "band", "left_semi").distinct())
    sets = paragraphs.select("name", "shingles").join(able.select("name").distinct(), "name", "left_semi").dropDuplicates(["name"])
    rows = able.join(sets, "name").select("band", F.col("name").alias("paragraph"), "shingles")
    links = rows.repartition("band").sortWithinPartitions("band").mapInArrow(_compare_in_bands(similarity), "a long, b long")
    groups = checkpointed(connected_components(links, "a", "b"))
    found = checkpointed(paragraphs.select("id", "word", "n_words", "name").join(groups, F.col("name") == F.col("node")).drop("name", "node"))
    first = found.groupBy("component").agg(F.min(F.struct("id", "word")).alias("first"))
    removed = F.struct("id", "word") != F.col("first")
    return found.join(first, "component").select("id", "word", "n_words", F.col("first.id").alias("first_id"), removed.alias("removed"))


def exact_passages(pieces: DataFrame, min_words: int) -> DataFrame:
    """(id, word, n_words, first_id, removed) of runs of recurring pieces.

    Parts that occur earlier are to be removed; those that occur here first stay.
    """
    recurring = checkpointed(pieces.groupBy("name").agg(F.count("*").alias("n"), F.min("id").alias("first_id")).where("n > 1").drop("n"))
    found = pieces.join(recurring, "name").select("id", "word", "n_words", "first_id", (F.col("again") | (F.col("id") != F.col("first_id"))).alias("removed"))
    order = Window.partitionBy("id").orderBy("word")
    follows = F.coalesce(F.lag(F.col("word") + F.col("n_words")).over(order) == F.col("word"), F.lit(False))
    same = follows & F.coalesce(F.lag("removed").over(order) == F.col("removed"), F.lit(False))
    found = found.withColumns({"new_run": (~follows).cast("int"), "new_part": (~same).cast("int")})
    found = found.withColumns({"run": F.sum("new_run").over(order), "part": F.sum("new_part").over(order)})
    parts = found.groupBy("id", "run", "part", "removed").agg(F.min("word").alias("word"), F.sum("n_words").cast("int").alias("n_words"), F.min("first_id").alias("first_id"))
    long = F.sum("n_words").over(Window.partitionBy("id", "run")) >= min_words
    return parts.withColumn("long", long).where("long").select("id", "word", "n_words", "first_id", "removed")


def repeated_passages(docs: DataFrame, id: str, text: str, similarity: float = SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """(id, word, n_words, first_id, removed): the passages of each text that recur,
    exactly or nearly, in another place of any text.

    A passage begins at ``word``, numbered from 0.  ``first_id`` is the smallest id that
    has it or a part of it.  ``removed`` tells whether it occurs earlier; the first
    occurrence stays.  The edges of a passage, up to the nearest cut, aren't part of it.
    Ids are whole numbers, unique and not null; null and empty texts have no passages,
    and whole texts are read, however long.  Other columns are not used.
    """
    path = scratch_path(docs.sparkSession, "pieces")
    docs.select(F.col(id).cast("long").alias("id"), _cut(F.col(text)).alias("c")).select("id", "c.*").write.parquet(path)
    cut = docs.sparkSession.read.parquet(path)
    near = checkpointed(near_paragraphs(cut.select("id", F.inline("paragraphs")), similarity))
    exact = exact_passages(cut.select("id", F.inline("pieces")), min_words)
    end = lambda t: F.col(f"{t}.word") + F.col(f"{t}.n_words")
    inside = (F.col("e.id") == F.col("p.id")) & (F.col("e.word") >= F.col("p.word")) & (end("e") <= end("p"))
    return near.unionByName(exact.alias("e").join(near.alias("p"), inside, "left_anti")).withColumnRenamed("id", id)
