"""Byte-level BPE encoding and decoding of text columns.

A text is split by a pattern; each piece is encoded by itself.  The encoder is
a finite-state transducer that reads a piece byte by byte:

* A sequence of tokens is the BPE encoding of its bytes exactly if every two
  neighbours, merged by themselves, stay as they are.  So a path of the
  transducer need only remember its last token and the bytes read since.
* Several paths can be open at once.  The set of open paths is one state of
  the deterministic transducer, which is built as texts need it.
* With each byte the transducer tells the last token of what has been read.
  Tokens are certain, and emitted, once a single path is open, which is soon:
  a path ends where no token goes on with its bytes.

Token ids are packed as little-endian unsigned 32-bit integers in a binary
column: four bytes a token, and digests need no further encoding.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dentlake.llm.worker_models import kept

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What one Python worker keeps at most; beyond that it starts afresh.
MAX_CACHED_PIECES = 200_000
MAX_CACHED_PIECE_CHARS = 40
MAX_STATES = 120_000

#: Characters of a long text that are split into pieces at a time.
PART_CHARS = 1 << 16

#: Bytes read before certain tokens are emitted; most pieces are shorter.
MIN_EMITTED = 64

_WORD_END = regex.compile(r"\S(?= )")
_NODE_BITS = 24
_NODE = (1 << _NODE_BITS) - 1
#: In an open path: the node since the last token, times 256.
_AT_BITS = 32
_AT = (1 << _AT_BITS) - 1


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and a rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class Transducer:
    """Encodes the bytes of one piece; states are made on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.edges: dict[tuple[int, bool], list[tuple[bytes, float]] | None] = {}
        # The tree of all tokens: nodes, times 256, by 256 * parent + byte, and the token that ends at each.
        self.nodes: dict[int, int] = {}
        self.ending = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.nodes.setdefault(node | byte, len(self.ending) << 8)
                if node >> 8 == len(self.ending):
                    self.ending.append(-1)
            self.ending[node >> 8] = rank
        self.clear()

    def clear(self) -> None:
        """A state is its open paths, each one number: the last token plus one, and the node since."""
        self.numbers = {(0,): 0}
        self.states = [(0,)]
        self.moves: dict[int, int] = {}  # by 256 * state + byte: the next state and the last token, as one number
        self.stays: dict[int, bool] = {}

    def merges(self, data: bytes) -> list[list[bytes]]:
        """The definition of BPE: the parts before each merge and at the end."""
        steps = [[data[i : i + 1] for i in range(len(data))]]
        while len(parts := steps[-1]) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            steps.append([*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]])
        return steps

    def edge(self, token: int, right: bool) -> list[tuple[bytes, float]] | None:
        """The parts that stand at one end of a token while it is merged, each with
        the rank of the merge that ends it; None if BPE never makes the token, or
        not in the order of ranks."""
        if (token, right) not in self.edges:
            part, until, found = self.tokens[token], float("inf"), []
            while True:
                found.append((part, until))
                if len(part) == 1:
                    break
                steps = self.merges(part)
                if self.ranks[part] >= until or len(steps[-1]) > 1:
                    found = None
                    break
                part, until = steps[-2][-1 if right else 0], self.ranks[part]
            self.edges[token, right] = found
        return self.edges[token, right]

    def may_follow(self, last: int, token: int) -> bool:
        """Whether BPE leaves ``token`` as it is after ``last`` (-1: at the start)."""
        key = (last << 32) + token
        if (known := self.stays.get(key)) is None:
            known = self.stays[key] = self.compare(last, token)
        return known

    def compare(self, last: int, token: int) -> bool:
        befores, afters = self.edge(last, True) if last >= 0 else [], self.edge(token, False)
        if befores is not None and afters is not None:
            in_order = True
            for before, ends in befores:
                for after, until in afters:
                    rank = self.ranks.get(before + after)
                    if rank is not None:
                        in_order &= rank > max(self.ranks[before], self.ranks[after])
                        if in_order and rank < ends and rank <= until:  # of equal merges the left one is first
                            return False
            if in_order:
                return True
        pair = [self.tokens[t] for t in (last, token) if t >= 0]
        return self.merges(b"".join(pair))[-1] == pair

    def move(self, key: int) -> int:
        """The next state and, in the lower bits, the last token of what has been read."""
        byte, paths, last, child, ending = key & 255, [], -1, self.nodes.get, self.ending
        for path in self.states[key >> 8]:
            at = path & _AT
            if node := child(at | byte):
                paths.append(path - at + node)
                if last < 0 <= (token := ending[node >> 8]) and self.may_follow((path >> _AT_BITS) - 1, token):
                    last = token
        paths.append(last + 1 << _AT_BITS)
        state = tuple(paths)
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        self.moves[key] = found = number << _NODE_BITS | last
        return found

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:  # a whole piece that is a token needs no merges
            return [self.ranks[piece]]
        if len(self.states) > MAX_STATES or len(self.stays) > 2 * MAX_STATES:
            self.clear()
        number, known, lasts, out, is_long = 0, self.moves.get, [], [], len(piece) > MIN_EMITTED
        for at, byte in enumerate(piece):
            found = known(number << 8 | byte)
            if found is None:
                # One new state a piece: what pieces seldom have in common isn't kept.
                found = self.move(number << 8 | byte)
                lasts.append(found & _NODE)
                return out + self.follow(self.states[found >> _NODE_BITS], piece[at + 1 :], lasts)
            number = found >> _NODE_BITS
            lasts.append(found & _NODE)
            if is_long and len(lasts) > MIN_EMITTED and len(self.states[number]) == 1:
                out += self.certain(lasts)
                lasts = []
        return out + self.certain(lasts)

    def follow(self, paths: Iterable[int], rest: bytes, lasts: list[int]) -> list[int]:
        """The tokens of a piece whose first bytes led to ``paths``, without keeping states."""
        child, ending, known, out = self.nodes.get, self.ending, self.stays.get, []
        is_long = len(lasts) + len(rest) > MIN_EMITTED
        for byte in rest:
            open_paths, last = [], -1
            for path in paths:
                at = path & _AT
                if node := child(at | byte):
                    open_paths.append(path - at + node)
                    if last < 0 <= (token := ending[node >> 8]):
                        before = (path >> _AT_BITS) - 1
                        fits = known((before << 32) + token)
                        if fits or fits is None and self.may_follow(before, token):
                            last = token
            open_paths.append(last + 1 << _AT_BITS)
            paths = open_paths
            lasts.append(last)
            if is_long and len(lasts) > MIN_EMITTED and len(paths) == 1:
                out += self.certain(lasts)
                lasts = []
        return out + self.certain(lasts)

    def certain(self, lasts: list[int]) -> list[int]:
        """The tokens of the bytes read, from the last token at each byte."""
        out, at = [], len(lasts)
        while at:
            out.append(lasts[at - 1])
            at -= self.lengths[out[-1]]
        return out[::-1]


class Encoder(dict):
    """Packed ids of whole texts; itself the cache of short pieces.

    When the cache is full, its pieces are kept aside, and those that occur
    again come back.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.split = regex.compile(pattern).findall
        self.aside: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.aside.get(piece)
        if packed is None:
            ids = self.transducer.encode(piece.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= MAX_CACHED_PIECE_CHARS:
            if len(self) >= MAX_CACHED_PIECES:
                self.aside = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join([b"".join(map(self.__getitem__, self.split(part))) for part in parts(text or "")])

    def count(self, text: str | None) -> int:
        """Number of tokens."""
        return sum(sum(map(len, map(self.__getitem__, self.split(part)))) for part in parts(text or "")) // 4


def parts(text: str) -> Iterator[str]:
    """A long text in parts that start with a space after a character that is none;
    the split pattern has no piece that goes on there."""
    start = 0
    while len(text) - start > PART_CHARS:
        cut = _WORD_END.search(text, start + PART_CHARS)
        if not cut:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:] if start else text


class Utf8Stream:
    """Text of bytes that come in parts; a character cut by a part's end waits for the rest.

    The state is the bytes of the unfinished character.  Bytes that are no
    UTF-8 become U+FFFD.
    """

    def __init__(self):
        self.unfinished = b""

    def feed(self, data: bytes) -> str:
        data = self.unfinished + data
        end = len(data)
        for back in range(1, min(3, end) + 1):
            byte = data[end - back]
            if byte >= 0xC0:  # the first byte of a character, which tells its length
                due = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                end -= back if due > back else 0
            if byte < 0x80 or byte >= 0xC0:
                break
        self.unfinished = data[end:]
        return data[:end].decode("utf-8", "replace")

    def finish(self) -> str:
        rest, self.unfinished = self.unfinished, b""
        return rest.decode("utf-8", "replace")


def decode(tokens: dict[int, bytes], ids: bytes | None, part: int = 1 << 16) -> str:
    """The text of packed ids, decoded ``part`` tokens at a time."""
    stream, numbers = Utf8Stream(), np.frombuffer(ids or b"", "<u4")
    parts = (b"".join(map(tokens.__getitem__, numbers[i : i + part].tolist())) for i in range(0, len(numbers), part))
    return "".join([*map(stream.feed, parts), stream.finish()])


def encoder(rank_lines: bytes, pattern: str) -> Encoder:
    return Encoder(parse_ranks(rank_lines), pattern)


def _in_parts(function, values: pa.Array, kind: pa.DataType, rows: int = 256) -> pa.Array:
    """``function`` of each value; only a few at a time are Python objects."""
    parts = (values.slice(i, rows).to_pylist() for i in range(0, len(values), rows))
    return pa.concat_arrays([pa.array([], kind), *(pa.array(list(map(function, part)), kind) for part in parts)])


class Tokenizer:
    """Column functions for one rank file (a path that the submitting process can open).

    A null text counts as empty: no tokens, and decoded to an empty text.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as f:
            self.rank_lines = spark.sparkContext.broadcast(f.read())
        self.pattern = pattern

    def encode(self, text: Column) -> Column:
        """Packed token ids of each whole text."""
        lines, pattern = self.rank_lines, self.pattern

        @F.arrow_udf("binary")
        def packed_ids(texts: pa.Array) -> pa.Array:
            return _in_parts(kept(encoder, lines.value, pattern).encode, texts, pa.binary())

        # A plan may repeat deterministic functions in every column that uses them.
        return packed_ids.asNondeterministic()(text)

    def round_trip(self, text: Column) -> Column:
        """struct<ids, text>: packed token ids of each whole text, and the text decoded from them."""
        lines, pattern = self.rank_lines, self.pattern

        @F.arrow_udf("struct<ids: binary, text: string>")
        def both(texts: pa.Array) -> pa.Array:
            own = kept(encoder, lines.value, pattern)
            ids = _in_parts(own.encode, texts, pa.binary())
            return pa.StructArray.from_arrays([ids, _in_parts(lambda p: decode(own.transducer.tokens, p), ids, pa.string())], ["ids", "text"])

        return both.asNondeterministic()(text)

    def count(self, text: Column) -> Column:
        """Number of tokens of each whole text."""
        lines, pattern = self.rank_lines, self.pattern

        @F.arrow_udf("long")
        def n_tokens(texts: pa.Array) -> pa.Array:
            return _in_parts(kept(encoder, lines.value, pattern).count, texts, pa.int64())

        return n_tokens(text)

    def decode(self, ids: Column) -> Column:
        """Text of packed token ids."""
        lines, pattern = self.rank_lines, self.pattern

        @F.arrow_udf("string")
        def decoded(packed: pa.Array) -> pa.Array:
            tokens = kept(encoder, lines.value, pattern).transducer.tokens
            return _in_parts(lambda p: decode(tokens, p), packed, pa.string())

        return decoded(ids)
