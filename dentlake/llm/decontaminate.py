"""Finding and removing passages of benchmark items in documents.

All items form one suffix automaton over words.  Reading a document word by
word, its state is the longest run of words ending there that some item also
has.  A run as long as a window (or a whole shorter item) is a hit.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dentlake.llm.worker_models import kept
from dentlake.session import checkpointed

#: Consecutive words that an item and a document must share.
WINDOW = 10
#: Bytes of items in one automaton; more items are matched in several passes.
AUTOMATON_BYTES = 1 << 20

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: A-Z in lower case; all other ASCII but letters and digits as a space.
_PLAIN = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

_HITS = "struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<string>, places: array<struct<start: int, end: int>>>"
_PAIRS = {names: pa.list_(pa.struct([(n, pa.int32()) for n in names])) for names in (("first", "last"), ("start", "end"))}
_HITS_ARROW = pa.struct([("n_words", pa.int64()), ("spans", _PAIRS["first", "last"]), ("items", pa.list_(pa.string())), ("places", _PAIRS["start", "end"])])


def words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or b"").translate(_PLAIN).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, items: tuple[tuple[str | None, bytes], ...], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.whole: dict[int, tuple[int, set[str]]] = {}  # items shorter than a window, by the state of all their words
        self.known: dict[tuple[int, int], tuple[int, frozenset[str]]] = {}
        sequences = [(name, sequence) for name, text in items if (sequence := words(text))]
        self.shortest = min([window, *(len(s) for _, s in sequences)])
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        for name, sequence in sequences:
            at = 0
            for word in sequence:
                at = up = self.next[at][word]
                while up > 0 and name not in self.items[up]:
                    self.items[up].add(name)
                    up = self.link[up]
            if len(sequence) < window:
                self.whole.setdefault(at, (len(sequence), set()))[1].add(name)

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.items.append(set())
        return len(self.next) - 1

    def _split(self, at: int, word: bytes) -> int:
        """The state for ``word`` after ``at``, parted from longer runs if need be."""
        old = self.next[at][word]
        if self.length[old] == self.length[at] + 1:
            return old
        new = self._state(self.length[at] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, at = self._state(self.length[last] + 1, {}, 0), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def windows(self, state: int, length: int) -> tuple[int, frozenset[str]]:
        """Of the windows that end here: the longest one's length, and all their items."""
        if (state, length) not in self.known:
            longest, items, at = 0, set(), state
            while at > 0:
                if self.length[self.link[at]] < self.window <= min(length, self.length[at]):
                    longest = self.window
                    items |= self.items[at]
                whole, names = self.whole.get(at, (length + 1, set()))
                if whole <= length:
                    longest = max(longest, whole)
                    items |= names
                at = self.link[at]
            self.known[state, length] = longest, frozenset(items - {None})
        return self.known[state, length]

    def matches(self, text: bytes | None) -> dict:
        """Words in the text, spans of hit words (first and last number), the items hit, and the bytes of each span."""
        moves, link, lengths, shortest = self.next, self.link, self.length, self.shortest
        state = length = 0
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        sequence = words(text)
        for i, word in enumerate(sequence):
            while state and word not in moves[state]:
                state = link[state]
                length = lengths[state]
            if word in moves[state]:
                state = moves[state][word]
                length += 1
                if length >= shortest:
                    hit, names = self.windows(state, length)
                    if hit:
                        first = i - hit + 1
                        while spans and spans[-1][1] >= first - 1:
                            first = min(first, spans.pop()[0])
                        spans.append((first, i))
                        items |= names
        at = [m.span() for m in _WORD.finditer(text)] if spans else []
        return {
            "n_words": len(sequence),
            "spans": [{"first": a, "last": b} for a, b in spans],
            "items": sorted(items),
            "places": [{"start": at[a][0], "end": at[b][1]} for a, b in spans],
        }


def _matcher(known: Broadcast, window: int):
    @F.arrow_udf(_HITS)
    def hits(texts: pa.Array) -> pa.Array:
        automaton = kept(ItemAutomaton, known.value, window)
        return pa.array([automaton.matches(t.as_py()) for t in texts], _HITS_ARROW)

    # A plan may repeat deterministic functions in every filter and column that uses them.
    return hits.asNondeterministic()


def find_passages(docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str, to: str = "hits", window: int = WINDOW) -> DataFrame:
    """``docs`` with a column ``to``: words in the whole text, spans of words that
    lie in a window of an item, the ids (as text) of the items of these windows,
    and the bytes from the start to the end of each span.

    Null texts have no words; items without words match nothing; an item
    without an id is matched but not named.  A column ``to`` that ``docs`` has
    already is replaced.
    """
    source = items.select(F.col(item_id).cast("string").alias("name"), F.col(item_text).cast("binary").alias("text")).where("octet_length(text) > 0")
    blocks = -(-(source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // AUTOMATON_BYTES)
    docs = docs.withColumn(to, F.lit(None).cast(_HITS))
    for block in range(max(1, blocks)):
        part = source.where(F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))) == block).distinct()
        known = docs.sparkSession.sparkContext.broadcast(tuple((r.name, bytes(r.text)) for r in part.collect()))
        if block:
            docs = checkpointed(docs)
        found, before = _matcher(known, window)(F.col(text).cast("binary")), F.col(to)
        docs = docs.withColumn(to, found if not block else F.struct(
            before["n_words"].alias("n_words"),
            F.concat(before["spans"], found["spans"]).alias("spans"),
            F.array_union(before["items"], found["items"]).alias("items"),
            F.concat(before["places"], found["places"]).alias("places"),
        ))
    return docs


def hit_words(hits: Column) -> Column:
    """Number of words in the spans; those of several passes can overlap."""
    return F.size(F.array_distinct(F.flatten(F.transform(hits["spans"], lambda s: F.sequence(s["first"], s["last"]))))).cast("long")


def without_places(text: Column, places: Column) -> Column:
    """The text without the bytes at ``places``, which may overlap.

    Spark cuts by itself: a second Python function after the one that finds the
    places would need a second Python worker, and its memory, for every task.
    """
    data = text.cast("binary")
    piece = lambda at, until: F.array(F.substring(data, at + 1, until - at).cast("string"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    cut = lambda done, p: F.struct(F.greatest(done["at"], p["end"]).alias("at"), F.concat(done["kept"], piece(done["at"], p["start"])).alias("kept"))
    rest = lambda done: F.array_join(F.concat(done["kept"], piece(done["at"], F.octet_length(data))), "")
    return F.make_valid_utf8(F.aggregate(F.array_sort(places), none, cut, rest))


def remove_passages(docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str, window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: hit spans are cut out of the text, and
    documents with more than ``max_share`` of their words hit are dropped."""
    hits = "__passage_hits"
    found = find_passages(docs, text, items, item_id, item_text, hits, window)
    few = hit_words(F.col(hits)) <= max_share * F.col(hits)["n_words"]
    cut = F.when(F.size(F.col(hits)["spans"]) > 0, without_places(F.col(text), F.col(hits)["places"])).otherwise(F.col(text))
    return found.where(few).withColumn(text, cut).drop(hits)
