"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Strict forms of each kind come first.  They are the seeds of a search for what
is written otherwise, such as phone numbers without a country code:

* Everything that looks roughly like an identifier is an instance, and the words
  around it are its patterns, as in "call me at _".
* A pattern is trusted for a kind if enough different instances in it are known
  to be of this kind, and few are not.
* An instance is of a kind if it has the looks of it and its trusted patterns
  together make it likely.  Then it is known, and helps to judge more patterns.

Patterns and instances form a graph that Spark scores in rounds.  Instances are
kept as digests, so that no personal data are stored on the way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dentlake.session import checkpointed, scratch_path

KINDS = ("email", "ip", "card", "phone")

#: Different known instances that a trusted pattern has at least, and their share in all of its instances.
MIN_KNOWN = 3
MIN_SHARE = 0.5
#: How likely an instance must be of a kind, given its patterns.
MIN_SCORE = 0.7
MAX_ROUNDS = 8

#: Characters around an instance that are searched for words.
CONTEXT_CHARS = 60

# A run of these characters is read once, whether or not a domain follows.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE_EMAIL = re.compile(r"""[^\s@<>()\[\]",;:=]+(@[^\s@<>()\[\]",;:=]*[^\s@<>()\[\]",;:=.!?])?""")
_LOOSE_IP = re.compile(r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
_LOOSE_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ().\-/]{0,2}[0-9])+(?![\w])")
_WORD = re.compile(r"[^\W\d_]+")

_SPANS = "array<struct<kind: string, start: int, end: int>>"
_FOUND = f"struct<known: {_SPANS}, sites: array<struct<known: string, looks: array<string>, start: int, end: int, instance: string, patterns: array<string>>>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_FOUND_ARROW = pa.struct([
    ("known", _SPANS_ARROW),
    ("sites", pa.list_(pa.struct([
        ("known", pa.string()), ("looks", pa.list_(pa.string())), ("start", pa.int32()), ("end", pa.int32()),
        ("instance", pa.string()), ("patterns", pa.list_(pa.string())),
    ]))),
])


def digits(value: str) -> list[int]:
    return [int(c) for c in value if "0" <= c <= "9"]


def passes_luhn(number: list[int]) -> bool:
    doubled = [sum(divmod(2 * d, 10)) for d in number[-2::-2]]
    return (sum(doubled) + sum(number[::-2])) % 10 == 0


def at_most_255(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) <= 255


def strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end (in characters) of all identifiers in a strict form, by kind."""
    if "@" in text:
        yield from (("email", *m.span()) for m in _EMAIL.finditer(text) if m[1])
    yield from (("ip", *m.span()) for m in _IP.finditer(text) if all(at_most_255(p) for p in m[0].split(".")))
    yield from (("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(n := digits(m[0])) <= 19 and passes_luhn(n))
    yield from (("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15)


def loose_spans(text: str) -> Iterator[tuple[list[str], int, int]]:
    """The kinds that other strings look like, with their start and end."""
    if "@" in text:
        yield from ((["email"], *m.span()) for m in _LOOSE_EMAIL.finditer(text) if m[1])
    if ":" in text:
        yield from ((["ip"], *m.span()) for m in _LOOSE_IP.finditer(text) if digits(m[0]) and ("::" in m[0] or m[0].count(":") > 3))
    for m in _LOOSE_NUMBER.finditer(text):
        n = len(digits(m[0]))
        looks = [kind for kind, fits in (("card", 12 <= n <= 19), ("phone", 7 <= n <= 15)) if fits]
        if looks:
            yield looks, *m.span()


def patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before, and the words on both sides, of a part of the text."""
    before = _WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower())[-2:]
    after = _WORD.search(text[end : end + CONTEXT_CHARS].lower())
    found = [" ".join([*before, "_"])] if len(before) == 2 else []
    return found + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def identifiers(text: str | None) -> dict:
    """Strict spans of a text, and all instances with their patterns."""
    text = text or ""
    known, sites = [], []
    if any(map(text.__contains__, "0123456789@")):
        known = list(strict_spans(text))
        sites = [(kind, [kind], start, end) for kind, start, end in known]
        taken = bytearray(len(text))
        for _, start, end in known:
            taken[start:end] = b"x" * (end - start)
        for looks, start, end in loose_spans(text):
            if not any(taken[start:end]):
                taken[start:end] = b"x" * (end - start)
                sites.append((None, looks, start, end))
    return {
        "known": [dict(zip(("kind", "start", "end"), span)) for span in known],
        "sites": [
            {
                "known": kind, "looks": looks, "start": start, "end": end, "patterns": patterns(text, start, end),
                "instance": blake2b(text[start:end].lower().encode("utf-8", "replace"), digest_size=16).hexdigest(),
            }
            for kind, looks, start, end in sites
        ],
    }


def _identifiers(text: Column) -> Column:
    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([identifiers(t.as_py()) for t in texts], _FOUND_ARROW)

    return found.asNondeterministic()(text)


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """(pattern, kind, share): patterns with enough known instances of a kind."""
    known = [F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS]
    counts = edges.groupBy("pattern").agg(F.count("*").alias("n"), *known)
    each = counts.select("pattern", "n", F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("known")) for k in KINDS))).alias("k"))
    share = F.col("k.known") / F.col("n")
    return each.where((F.col("k.known") >= MIN_KNOWN) & (share >= MIN_SHARE)).select("pattern", "k.kind", share.alias("share"))


def discovered(edges: DataFrame) -> DataFrame:
    """(instance, found): kinds of instances that no strict form matches.

    ``edges`` are different pairs of pattern and instance, with the instance's strict
    kind, if any, and its looks.
    """
    found = edges.select("instance", F.lit(None).cast("string").alias("found")).limit(0)
    n_found = 0
    for _ in range(MAX_ROUNDS):
        judged = edges.join(found, "instance", "left").withColumn("kind", F.coalesce("known", "found"))
        rules = trusted_patterns(judged)
        chances = (
            edges.where("known IS NULL").join(rules, "pattern").where(F.array_contains("looks", F.col("kind")))
            .groupBy("instance", "kind").agg((1 - F.product(1 - F.col("share"))).alias("score"))
        )
        best = chances.where(F.col("score") >= MIN_SCORE).groupBy("instance").agg(F.max_by("kind", F.struct("score", "kind")).alias("found"))
        found = checkpointed(best)
        before, n_found = n_found, found.count()
        if n_found == before:
            break
    return found


def find(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id`` of every document, with ``known``, its spans in a strict form, and
    ``found``, the spans that patterns tell; a span has a kind, a start and an end.

    Spans count characters, the end is exclusive, and none in ``found`` overlaps
    another span.  Whole texts are searched.  Null and empty texts have no spans.
    Repeated rows each get their spans.  Other columns are left out.
    """
    path = scratch_path(docs.sparkSession, "identifiers")
    docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), _identifiers(F.col(text)).alias("f")).select("id", "hash", "f.*").write.parquet(path)
    read = docs.sparkSession.read.parquet(path)

    sites = read.select("id", "hash", F.explode("sites").alias("s")).select("id", "hash", "s.*")
    edges = checkpointed(sites.select(F.explode("patterns").alias("pattern"), "instance", "known", "looks").distinct())
    spans = (
        sites.where("known IS NULL").join(discovered(edges), "instance")
        .groupBy("id", "hash").agg(F.collect_set(F.struct(F.col("found").alias("kind"), "start", "end")).alias("found"))
        .select(F.col("id").alias("of_id"), F.col("hash").alias("of_hash"), "found")
    )
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("hash") == F.col("of_hash"))
    none = F.array().cast(_SPANS)
    return read.join(spans, same, "left").select(F.col("id").alias(doc_id), "known", F.coalesce("found", none).alias("found"))


def in_order(spans: Column) -> Column:
    """Spans by kind, then start, as kind:start:end, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
