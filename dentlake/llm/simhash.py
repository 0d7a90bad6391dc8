"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most three bits differ in at most
one bit of one of their halves.  The anchors of a half are the words of the
Hamming code of 31 bits: every value lies within one bit of an anchor.  So each
fingerprint goes to all anchors within two bits, 16 for each half, and of two
near ones at least one anchor gets both.  Fingerprints are compared per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dentlake.llm.components import connected_components
from dentlake.llm.groups import whole_groups
from dentlake.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

#: Fingerprints at one anchor that are compared all with all; larger groups are searched.
SMALL_GROUP = 8
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 15


def fingerprint_text(text: str | None, n_words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the hashes of all shingles, repeats included.

    Words are parted by ASCII white space and A-Z count as a-z.  Fewer words
    than a shingle are one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - n_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, "i8")
    for i in range(0, n, COUNTED):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[i : i + COUNTED], ends[i : i + COUNTED])]
        counts += np.unpackbits(np.array(hashes, ">u8").view("u1")).reshape(-1, 64).sum(0, dtype="i4")
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprint(text: Column, n_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a long (its bits read as a signed number)."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_text(t, n_words) for t in texts], "u8").view("i8"))

    return fingerprints(text)


def anchors(bits: Column) -> Column:
    """All words of the Hamming code within two bits of the lowest 31 bits.

    The places (from 1) of a code word's set bits have the exclusive or 0, so
    two flips at places whose exclusive or is that of the value lead to one.
    """
    value = bits.bitwiseAND(F.lit((1 << 31) - 1))
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (place - 1) for place in range(1, 32) if place >> k & 1)
        syndrome = syndrome + F.bit_count(value.bitwiseAND(F.lit(mask))) % 2 * (1 << k)
    flips = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda i: i <= i.bitwiseXOR(syndrome.cast("int")))
    bit = lambda place: F.call_function("shiftright", F.call_function("shiftleft", F.lit(1).cast("long"), place), F.lit(1))
    return F.array_distinct(F.transform(flips, lambda i: value.bitwiseXOR(bit(i)).bitwiseXOR(bit(i.bitwiseXOR(syndrome.cast("int"))))))


def group_links(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that join what chains of near fingerprints join, at most one a value."""
    left, links = values, []
    while len(left) > 1:
        first, left = left[0], left[1:]
        waiting = [first]
        while waiting and len(left):
            near = np.bitwise_count(left ^ waiting.pop()) <= max_bits
            waiting += list(left[near])
            links += [(first, value) for value in left[near]]
            left = left[~near]
    return np.array(links, "u8").reshape(-1, 2).view("i8")


def _compare_at_anchors(max_bits: int):
    """Links between near fingerprints, from rows sorted by anchor."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "anchor"):
            anchor = table.column("anchor").to_numpy()
            value = table.column("value").to_numpy().view("u8")  # of signed numbers, other bits are counted
            sizes = np.diff(starts)
            for start, size in zip(starts[:-1][sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
                links = group_links(value[start : start + size], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])
            small = np.repeat((sizes <= SMALL_GROUP) & (sizes > 1), sizes)
            anchor, value = anchor[small], value[small]
            for gap in range(1, SMALL_GROUP):
                a, b = value[:-gap], value[gap:]
                found = (anchor[:-gap] == anchor[gap:]) & (np.bitwise_count(a ^ b) <= max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a[found].view("i8")), pa.array(b[found].view("i8"))], ["a", "b"])

    return compare


def near_groups(docs: DataFrame, id: str, fingerprint: str, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id): documents joined by chains of fingerprints
    that differ in at most ``max_bits`` (up to 3) bits get the smallest id among them.

    Ids and fingerprints are longs and not null.  Equal fingerprints are
    compared once.  No documents give no rows.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"anchors are laid out for up to {MAX_BITS} differing bits")
    docs = checkpointed(docs.select(F.col(id).alias("id"), F.col(fingerprint).alias("value")))
    values = docs.groupBy("value").agg(F.min("id").alias("first_id"))
    low, high = (anchors(F.call_function("shiftrightunsigned", F.col("value"), F.lit(shift))) for shift in (0, 32))
    halves = F.concat(F.transform(low, lambda a: a * 2), F.transform(high, lambda a: a * 2 + 1))
    placed = values.select(F.explode(halves).alias("anchor"), "value")
    links = placed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare_at_anchors(max_bits), "a long, b long")
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "value")
    grouped = checkpointed(values.join(roots, "value", "left").select("value", "first_id", F.coalesce("component", "value").alias("component")))
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(firsts, "component").select("value", "component_id")
    return docs.join(found, "value").select(F.col("id").alias(id), F.col("value").alias(fingerprint), "component_id")
