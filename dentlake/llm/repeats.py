"""Removing byte strings that occur more than once in a corpus.

Each string of ``LENGTH`` bytes has a core: of the runs of ``CORE`` bytes in it,
the one with the least hash.  Equal strings have equal cores at the same place,
so only texts around cores that occur twice need be compared:

1. count the cores of all texts;
2. cut out the region of every core that recurs: all strings that have it;
3. equal regions repeat each other wholly; different regions of one core are
   sorted by their suffixes, and neighbours with a common start of full length
   share a string.  The core itself counts as one symbol there.  Of a core with
   more than ``SORTED_REGIONS`` different regions, which may be too many for one
   task, the strings are counted by their digests instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dentlake.llm.groups import whole_groups
from dentlake.llm.suffix_order import suffix_order
from dentlake.session import checkpointed

LENGTH = 200
CORE = 120

#: Bytes of a text that are hashed at a time; parts overlap by a string.
PART = 1 << 20
#: Bytes around cores that are sorted together, unless one core has more.
SORTED = 1 << 18
#: Different regions of one core that are sorted in one task: about a million bytes.
SORTED_REGIONS = (1 << 20) // (2 * (LENGTH - CORE) + 2)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype="u8")
_FALL = np.uint64(pow(int(_ODD), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, "u8"), np.full(n - 1, base)]))


_UP, _DOWN = _powers(_ODD, PART + LENGTH), _powers(_FALL, PART + LENGTH)


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes."""
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(_BYTES[data] * _UP[: len(data)])])
    hashes = (sums[size:] - sums[:-size]) * _DOWN[: len(data) - size + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _BYTES[0] | np.uint64(1)
    return hashes ^ hashes >> np.uint64(29)


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def cores(data: bytes) -> np.ndarray:
    """Rows (hash, place, first string, last string): each core with the starts of the strings that have it."""
    found = []
    for at in range(0, max(0, len(data) - LENGTH + 1), PART):
        part = np.frombuffer(data, "u1")[at : at + PART + LENGTH - 1]
        hashes = run_hashes(part, CORE)
        place = np.uint64((1 << 21) - 1)
        least = window_least(hashes & ~place | np.arange(len(hashes), dtype="u8"), LENGTH - CORE + 1) & place
        starts = np.concatenate([[0], np.nonzero(least[1:] != least[:-1])[0] + 1])
        lasts = np.append(starts[1:], len(least)) - 1
        core = least[starts].astype("i8")
        found.append(np.stack([hashes[core].view("i8"), core + at, starts + at, lasts + at], 1))
    return np.concatenate(found) if found else np.zeros((0, 4), "i8")


def core_hashes(text: Column) -> Column:
    """48 bits of the hash of each core.  They tell which cores may recur, and take less room in
    shuffles; ``regions`` gives whole hashes, by which cores that only share these bits part again."""

    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([cores(t or b"")[:, 0] & ((1 << 48) - 1) for t in texts], dtype=object)

    return hashes(text)


def squeezed(text: Column) -> Column:
    """Binary texts, each compressed with its length ahead; shuffled whole texts take less room."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd")
        return pa.array([len(t).to_bytes(8, "big") + codec.compress(t, asbytes=True) for t in (x.as_py() for x in texts)], pa.binary())

    return compress(text)


def unsqueezed(data: bytes) -> bytes:
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "big"), asbytes=True)


_REGION = "array<struct<core: bigint, first: int, n: int, lead: int, around: binary>>"


def regions(text: Column, which: Column) -> Column:
    """The regions of the cores with the given numbers, of squeezed texts: the core's hash, the first
    of its strings and how many there are, and the bytes before (``lead``) and after the core."""

    @F.arrow_udf(_REGION)
    def cut(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        out = []
        for text, chosen in zip(texts, numbers):
            data = unsqueezed(text.as_py())
            rows = cores(data)[np.sort(np.array(chosen.as_py(), "i8"))].tolist()
            out.append([
                {"core": c, "first": a, "n": b - a + 1, "lead": p - a, "around": data[a:p] + data[p + CORE : b + LENGTH]}
                for c, p, a, b in rows
            ])
        kind = pa.struct([("core", pa.int64()), ("first", pa.int32()), ("n", pa.int32()), ("lead", pa.int32()), ("around", pa.binary())])
        return pa.array(out, pa.list_(kind))

    return cut(text, which)


def _runs(marks: np.ndarray) -> list[dict]:
    """First and last places of the runs of true marks."""
    edges = np.nonzero(np.diff(np.concatenate([[False], marks, [False]])))[0].tolist()
    return [{"first": a, "last": b - 1} for a, b in zip(edges[::2], edges[1::2])]


def shared_strings(around: list[bytes], leads: list[int], cores: list[int]) -> list[list[dict]]:
    """For each region, the runs of its strings that another region of the same core has."""
    need = LENGTH - CORE + 1
    pieces = []
    for i, (data, lead, core) in enumerate(zip(around, leads, cores)):
        data = np.frombuffer(data, "u1")
        # A symbol of its own, smaller than all others, ends each region.
        pieces += [data[:lead], [256 + core], data[lead:], [i - len(around)]]
    text = np.concatenate(pieces).astype("i8")
    order = suffix_order(text)
    order = order[order <= len(text) - need]
    strings, shared = np.lib.stride_tricks.sliding_window_view(text, need), np.zeros(len(text), bool)
    for i in range(0, len(order) - 1, 1 << 14):
        near = order[i : i + (1 << 14) + 1]
        same = (strings[near[1:]] == strings[near[:-1]]).all(1)
        shared[near[1:][same]] = shared[near[:-1][same]] = True
    ends = np.cumsum([len(data) + 2 for data in around])
    return [_runs(part) for part in np.split(shared, ends[:-1])]


def able_to_share(around: list[bytes], leads: list[int], cores: list[int]) -> list[int]:
    """The regions with half of what a string has beside its core in common with another one.

    A string that two regions share has at least that half before or after the core.
    """
    half = (LENGTH - CORE) // 2
    sides = [
        ((core, "before", data[at - half : at]) if at >= half else None, (core, "after", data[at : at + half]) if len(data) - at >= half else None)
        for data, at, core in zip(around, leads, cores)
    ]
    counts = Counter(side for both in sides for side in both if side)
    return [i for i, both in enumerate(sides) if any(counts[side] > 1 for side in both if side)]


def _compare_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    for table, starts in whole_groups(batches, "core"):
        names, leads, around = (table.column(c).to_pylist() for c in ("region", "lead", "around"))
        begin = 0
        for group, end in enumerate(starts[1:], 1):
            following = starts[min(group + 1, len(starts) - 1)]
            if end == starts[-1] or sum(map(len, around[begin:following])) > SORTED:
                cores = np.searchsorted(starts, np.arange(begin, end), "right").tolist()
                able = able_to_share(around[begin:end], leads[begin:end], cores)
                if able:
                    found = shared_strings(*([column[i] for i in able] for column in (around[begin:end], leads[begin:end], cores)))
                    yield pa.RecordBatch.from_arrays([pa.array([names[begin + i] for i in able], pa.int64()), pa.array(found, kind)], ["region", "strings"])
                begin = end


def _counted_strings(different: DataFrame) -> DataFrame:
    """(region, strings) as ``_compare_regions`` gives them, a run for each string; no task needs all regions of a core."""
    beside = LENGTH - CORE
    starts = F.sequence(F.lit(0), F.octet_length("around") - beside)
    placed = different.select("core", "lead", "around", "region", F.explode(starts).alias("at"))
    # Strings of one core are equal if they have it at the same place and the same bytes beside it.
    rest = F.unhex(F.md5(F.substring("around", F.col("at") + 1, F.lit(beside))))
    placed = placed.select("region", "at", "core", (F.col("lead") - F.col("at")).alias("before"), rest.alias("rest"))
    string = ["core", "before", "rest"]
    shared = placed.groupBy(string).agg(F.count("*").alias("n")).where("n > 1").select(string)
    run = F.struct(F.col("at").alias("first"), F.col("at").alias("last"))
    return placed.join(shared, string).groupBy("region").agg(F.collect_list(run).alias("strings"))


def repeated_strings(docs: DataFrame, id: str, text: str) -> DataFrame:
    """(id, spans): runs of string starts (first, last) in each text, given as
    binary, whose strings also begin somewhere else; texts without any have no row."""
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.octet_length("text") >= LENGTH)
    placed = docs.select("id", F.posexplode(core_hashes(F.col("text"))).alias("no", "core"))
    recurring = placed.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    chosen = placed.join(recurring, "core").groupBy("id").agg(F.collect_list("no").alias("chosen"))
    cut = docs.select("id", squeezed(F.col("text")).alias("text")).join(chosen, "id").select("id", F.explode(regions(F.col("text"), F.col("chosen"))).alias("r")).select("id", "r.*")
    cut = checkpointed(cut.withColumn("region", F.xxhash64("core", "lead", "around")))
    copies = cut.groupBy("region", "core").agg(F.count("*").alias("copies"))
    several = copies.groupBy("core").agg(F.count("*").alias("n_regions")).where("n_regions > 1")
    different = checkpointed(cut.join(several, "core").select("core", "lead", "around", "region", "n_regions").distinct())
    few = F.col("n_regions") <= SORTED_REGIONS
    shared = (
        different.where(few)
        .drop("n_regions")
        .repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(_compare_regions, "region long, strings array<struct<first: int, last: int>>")
        .union(_counted_strings(different.where(~few)))
    )
    found = copies.join(shared, "region", "left").select("region", "copies", "strings").where("copies > 1 OR size(strings) > 0")
    strings = F.when(F.col("copies") > 1, F.array(F.struct(F.lit(0).alias("first"), (F.col("n") - 1).alias("last")))).otherwise(F.col("strings"))
    spans = F.transform(strings, lambda s: F.struct((F.col("first") + s["first"]).alias("first"), (F.col("first") + s["last"]).alias("last")))
    return cut.select("id", "first", "n", "region").join(found, "region").groupBy("id").agg(F.flatten(F.collect_list(spans)).alias("spans"))


def cut_strings(data: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The bytes that no string of the spans covers, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    for span in sorted(spans or (), key=lambda s: s["first"]):
        if span["first"] > at or not runs:
            kept.append(data[at : span["first"]])
            runs += 1
        at = max(at, span["last"] + LENGTH)
    return b"".join([*kept, data[at:]]), runs


def drop_repeated_strings(docs: DataFrame, id: str, text: str, kept: str = "kept", n_spans: str = "n_spans") -> DataFrame:
    """``docs`` with the UTF-8 bytes of each whole text that are in no repeated string
    of 200 bytes (a binary column), and the number of runs that were removed.

    All occurrences go, the first too.  Null texts are empty.  Ids are unique
    and not null; columns ``kept`` and ``n_spans`` that ``docs`` has are replaced.
    """
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    spans = repeated_strings(docs.select(id, data.alias("__data")), id, "__data").withColumnsRenamed({"id": "__id", "spans": "__spans"})

    @F.arrow_udf("struct<kept: binary, runs: int>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = [cut_strings(unsqueezed(t.as_py()), s.as_py()) for t, s in zip(texts, spans)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.int32())], ["kept", "runs"])

    joined = docs.withColumn("__data", squeezed(data)).join(spans, docs[id] == spans["__id"], "left")
    joined = joined.withColumn("__cut", cut(F.col("__data"), F.col("__spans")))
    return joined.withColumns({kept: F.col("__cut.kept"), n_spans: F.col("__cut.runs")}).drop("__id", "__spans", "__cut", "__data")
