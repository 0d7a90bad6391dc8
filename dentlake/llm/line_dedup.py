"""Removing lines that an earlier line repeats, exactly or but for one word.

Lines one edit apart (a word replaced, added or left out) become equal when at
most one word is deleted from each.  So every line gives a hashed key for itself
and for each of its variants with one word less, and equal keys bring near
lines together.  Only lines that share one half with another line can have such
a neighbour; all others are left out before variants are made.

A key is the exclusive or of the hashes of all words with their places, so that
a variant's key follows from the line's without hashing all words again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dentlake.session import checkpointed

#: In shorter lines one word may make the difference; only exact repeats count.
MIN_WORDS_NEAR = 5
#: What blank lines consist of; they part paragraphs, and stay.
_BLANK = " \t\r\f\v\u00a0\u3000"

_LINES_A_TEXT = 1 << 31


def _halves(line: Column, n: Column) -> list[Column]:
    """Hashes of the first and last half: of lines as long (``n`` words), and of lines one word shorter.

    Of two lines one edit apart, the shorter one's first or last half is in both.
    """
    part = lambda count: F.call_function("substring_index", line, F.lit(" "), count)

    def sides(m: Column) -> list[Column]:
        half = F.floor(m / 2).cast("int")
        return [F.xxhash64(m, F.lit(0), part(half)), F.xxhash64(m, F.lit(1), part(half - m))]

    return [F.when(n >= MIN_WORDS_NEAR, h) for m in (n, n - 1) for h in sides(m)]


def _variants(lines: DataFrame) -> DataFrame:
    """(hash, place, role, key) of ``lines`` (with their words): keys of the line itself
    ("whole"), and without single words, for lines that are one word shorter ("longer")
    and for those that differ in the same place ("same").

    ``sides`` tells which halves other lines share; a word is only left out beyond a
    shared half, as the edit can't be within it.
    """
    all_of = lambda hashes: F.aggregate(hashes, F.lit(0).cast("long"), lambda key, h: key.bitwiseXOR(h))
    n, width = F.size("words"), F.col("width")
    # ``moved``: what each word adds to the key when it moves up one place.
    lines = lines.select(
        "*",
        F.greatest(F.lit(8), F.ceil(F.cbrt(n))).cast("int").alias("width"),
        F.transform("words", lambda word, i: F.xxhash64(word, i).bitwiseXOR(F.xxhash64(word, i - 1))).alias("moved"),
        all_of(F.transform("words", lambda word, i: F.xxhash64(word, i))).alias("whole"),
    )
    # Blocks of ``width`` words, so that no variant has to go through the whole line.
    blocks = F.transform(F.sequence(F.lit(0), F.floor((n - 1) / width).cast("int")), lambda k: all_of(F.slice("moved", k * width + 1, width)))
    lines = lines.withColumn("blocks", blocks)
    before = F.transform("blocks", lambda block, k: all_of(F.slice("blocks", 1, k)))
    lines = lines.withColumns({"before": before, "all_moved": F.col("whole").bitwiseXOR(all_of("blocks"))})

    def less(i: Column) -> Column:
        """The key without word ``i`` (from 1): the words before it stay, those behind it move up."""
        inside = F.pmod(i - 1, width)
        stay = F.get("before", F.floor((i - 1) / width).cast("int")).bitwiseXOR(all_of(F.slice("moved", i - inside, inside)))
        return F.col("all_moved").bitwiseXOR(F.xxhash64(F.get("words", i - 1), i - 2)).bitwiseXOR(stay)

    shared = lambda side: F.col("sides").bitwiseAND(F.lit(1 << side)) != 0

    def beyond(first: int, m: Column) -> Column:
        half = F.floor(m / 2).cast("int")
        start, end = F.when(shared(first + 1), 1).otherwise(half + 1), F.when(shared(first), n).otherwise(n - m + half)
        return F.when(shared(first) | shared(first + 1), F.sequence(start, end)).otherwise(F.array().cast("array<int>"))

    entry = lambda role, key: F.struct(F.lit(role).alias("role"), key.alias("key"))
    entries = F.concat(
        F.array(entry("whole", F.col("whole"))),
        F.transform(beyond(0, n), lambda i: entry("same", F.xxhash64(less(i), i))),
        F.transform(beyond(2, n - 1), lambda i: entry("longer", less(i))),
    )
    return lines.select("hash", "place", F.inline(entries))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether two word arrays are equal but for one word replaced, added or left out."""
    at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest = lambda words, start: F.slice(words, start, F.size(words) + 1)
    return (
        F.when(F.size(a) == F.size(b), rest(a, at + 1) == rest(b, at + 1))
        .when(F.size(a) == F.size(b) + 1, rest(a, at + 1) == rest(b, at))
        .when(F.size(b) == F.size(a) + 1, rest(b, at + 1) == rest(a, at))
        .otherwise(False)
    )


def _near_lines(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """``hash`` of the lines that an earlier distinct line is one edit away from."""
    halves = distinct.select("hash", "first", F.posexplode(F.array("h0", "h1", "h2", "h3")).alias("side", "half")).where("half IS NOT NULL")
    # Sides 0 and 1 are halves as the line has them, 2 and 3 those of lines one word shorter.
    shared = halves.groupBy("half").agg(F.count("*").alias("n"), F.count_if(F.col("side") < 2).alias("n_own")).where("n > 1 AND n_own > 0")
    # A line whose half only longer lines share needs no variants of its own.
    side = F.when((F.col("side") >= 2) | (F.col("n_own") > 1), F.call_function("shiftleft", F.lit(1), F.col("side"))).otherwise(0)
    able = halves.join(shared, "half").groupBy("hash", "first").agg(F.bit_or(side).alias("sides"))
    able = lines.select("hash", "place", "line").join(able, "hash").where("place = first").select("hash", "place", "sides", F.split("line", " ").alias("words"))
    able = checkpointed(able)
    keys = _variants(able)
    earliest = (
        keys.groupBy("key")
        .agg(F.count("*").alias("n"), F.min(F.when(F.col("role") == "whole", F.col("place"))).alias("whole"), F.min(F.when(F.col("role") != "whole", F.col("place"))).alias("less"))
        .where("n > 1")
    )
    before = F.when(F.col("role") == "longer", F.col("whole")).otherwise(F.col("less"))
    pairs = keys.join(earliest, "key").withColumn("before", before).where("before < place").select("hash", "place", "before").distinct()
    words, other = able.select("place", "words"), able.select(F.col("place").alias("before"), F.col("words").alias("other"))
    return pairs.join(words, "place").join(other, "before").where(_one_edit(F.col("words"), F.col("other"))).select("hash").distinct()


def repeated_lines(docs: DataFrame, id: str, text: str) -> DataFrame:
    """(id, line numbers from 0) of the lines that repeat an earlier one of any document.

    Earlier means a smaller id, or the same document and a smaller line number.
    A line goes if any earlier line equals it or is one edit away, whether or
    not that one stays itself; blank lines stay.  Ids are whole numbers, unique and not null.
    """
    lines = docs.select(F.col(id).cast("long").alias("id"), F.posexplode(F.split(text, "\n")).alias("no", "line"))
    n_words = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    lines = lines.where(F.trim("line", F.lit(_BLANK)) != "").select(
        "id",
        "no",
        "line",
        (F.col("id").cast("decimal(20,0)") * F.lit(_LINES_A_TEXT) + F.col("no")).cast("decimal(38,0)").alias("place"),
        F.unhex(F.md5(F.col("line").cast("binary"))).alias("hash"),
    )
    names = [f"h{i}" for i in range(4)]
    hashed = lines.withColumn("n_words", n_words)
    hashed = hashed.withColumns(dict(zip(names, _halves(F.col("line"), F.col("n_words")))))
    distinct = checkpointed(hashed.groupBy("hash", *names).agg(F.min("place").alias("first"), F.count("*").alias("n")))
    near = _near_lines(lines, distinct).withColumn("near", F.lit(True))
    copied = distinct.join(near, "hash", "left").where("n > 1 OR near").select("hash", "first", "near")
    gone = lines.select("id", "no", "hash", "place").join(copied, "hash").where("near OR place != first")
    return gone.groupBy("id").agg(F.collect_list("no").alias("lines"))


def drop_repeated_lines(docs: DataFrame, id: str, text: str, n_removed: str = "n_removed_lines") -> DataFrame:
    """``docs`` without repeated lines, and the number removed from each text.

    Texts of which nothing stays become empty; null texts stay null, and so
    does every empty text.  A column ``n_removed`` that ``docs`` has is replaced.
    """
    gone = repeated_lines(docs, id, text).select(F.col("id").alias("__id"), F.col("lines").alias("__lines"))
    # A column of its own, so that a text is split once and not for every line.
    lines = F.when(F.col("__lines").isNotNull(), F.split(text, "\n"))
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("__all") - 1), F.col("__lines")))
    rest = F.array_join(F.transform(kept, lambda i: F.get("__all", i)), "\n")
    return (
        docs.join(gone, docs[id].cast("long") == gone["__id"], "left")
        .withColumn("__all", lines)
        .withColumn(text, F.when(F.col("__lines").isNotNull(), rest).otherwise(F.col(text)))
        .withColumn(n_removed, F.when(F.col("__lines").isNotNull(), F.size("__lines")).otherwise(0))
        .drop("__id", "__lines", "__all")
    )
