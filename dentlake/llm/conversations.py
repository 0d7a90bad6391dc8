"""Repairing conversations: the cheapest edits that give them a regular structure.

A regular conversation is empty or has an optional system turn, then pairs of a
user turn and an assistant turn.  Roles count by their first letter.  Turns are
kept (free), given the role that is due (2), deleted (3) or inserted without text
(2).  Turns without text and repeated turns must be deleted; keeping a turn that
ends in the middle of a sentence costs 1 more.

Each conversation is read once, in order.  All that is known of the turns read so
far is the least cost of ending at each place of the pattern, and how the edits
behind these costs compare.  For each turn and place, one byte says which edit
came last and from where.  Tracing these bytes back from the end gives the edits.
Turns and bytes of a long conversation are put aside in a temporary file, which
only the task that wrote it reads.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

#: Places in the pattern: at the start, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Places where a conversation may end.
COMPLETE = (START, ASSISTANT)
#: The place that the turn due next leads to, and its role.
DUE = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
#: From no place do more insertions in a row lead anywhere new.
MAX_INSERTED = 2

#: Turns of one conversation that are held in memory.
HELD_TURNS = 50_000
#: Rows of a batch that is returned.
BATCH_ROWS = 4096

_EDITED = "t bigint, r string, x string, fault string, edit string, new_role string"
_SUMMARY = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: What is known of the turns read: for each place its cost (None: out of reach)
#: and how its edits compare with those of the others in alphabetical order.
Paths = tuple[tuple[int | None, int], ...]
AT_START: Paths = ((0, 0), (None, 0), (None, 0), (None, 0))


def after_inserting(place: int, times: int) -> int:
    for _ in range(times):
        place = DUE[place][0]
    return place


def moves(place: int, role: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn met at ``place``: the edit, its cost and where it leads."""
    yield DELETE, COSTS[DELETE], place
    if fault not in (BLANK, DUPLICATE):
        extra = 1 if fault == TRUNCATED else 0
        due = DUE[place][0]
        yield REROLE, COSTS[REROLE] + extra, due
        if role == {USER: "u", ASSISTANT: "a"}[due]:
            yield KEEP, extra, due
        elif role == "s" and place == START:
            yield KEEP, extra, SYSTEM


@lru_cache(maxsize=100_000)
def step(paths: Paths, role: str, fault: str | None) -> tuple[Paths, bytes]:
    """``paths`` after one more turn, and for each place where its edits come from.

    Of edits of the same cost, those first in alphabetical order count.
    """
    best: dict[int, tuple] = {}
    for place, (cost, order) in enumerate(paths):
        for times in range(MAX_INSERTED + 1 if cost is not None else 0):
            for edit, more, to in moves(after_inserting(place, times), role, fault):
                key = (cost + times * COSTS[INSERT] + more, order, INSERT * times + edit, place)
                best[to] = min(best.get(to, key), key)
    least = min(key[0] for key in best.values())
    ranks = {to: i for i, to in enumerate(sorted(best, key=lambda to: best[to][1:3]))}
    after = tuple((best[to][0] - least, ranks[to]) if to in best else (None, 0) for to in range(4))
    codes = ((best[to][3] << 4 | (len(best[to][2]) - 1) << 2 | "KRD".index(best[to][2][-1])) if to in best else 0 for to in range(4))
    return after, bytes(codes)


class Conversation:
    """The turns of one conversation: (turn, role, text, fault)."""

    def __init__(self, held: int = HELD_TURNS):
        self.held, self.paths = held, AT_START
        self.turns: list[tuple] = []
        self.codes = bytearray()
        self.aside = None
        self.parts: list[tuple[int, int]] = []  # where a part begins in the file, and its codes in their file

    def add(self, turn: tuple) -> None:
        self.paths, codes = step(self.paths, turn[1][:1], turn[3])
        self.turns.append(turn)
        self.codes += codes
        if len(self.turns) >= self.held:
            self.put_aside()

    def put_aside(self) -> None:
        if self.aside is None:
            self.aside = tempfile.TemporaryFile(), tempfile.TemporaryFile()
        self.parts.append(tuple(file.tell() for file in self.aside))
        for file, part in zip(self.aside, (self.turns, bytes(self.codes))):
            pickle.dump(part, file)
        self.turns, self.codes = [], bytearray()

    def read(self, part: int, file: int):
        self.aside[file].seek(self.parts[part][file])
        return pickle.load(self.aside[file])

    def end(self) -> tuple[int, int]:
        """Where the cheapest edits of all turns end, and the turns inserted at the very end."""
        ends = [
            (cost + times * COSTS[INSERT], order, times, place)
            for place, (cost, order) in enumerate(self.paths)
            for times in range(MAX_INSERTED + 1)
            if cost is not None and after_inserting(place, times) in COMPLETE
        ]
        return min(ends)[:1:-1]

    def edited(self) -> Iterator[tuple]:
        """(turn, role, text, fault, edit, new role) of every turn, with those inserted."""
        place, last_inserted = self.end()
        last_place, places = place, []
        for part in reversed(range(len(self.parts) + 1)):
            codes = self.codes if part == len(self.parts) else self.read(part, 1)
            places.append(place)
            for at in range(len(codes) - 4, -1, -4):
                place = codes[at + place] >> 4
        for part, end in enumerate(reversed(places)):
            own = part == len(self.parts)
            turns, codes = (self.turns, self.codes) if own else (self.read(part, 0), self.read(part, 1))
            yield from edit_turns(turns, codes, end)
        yield from insertions(last_place, last_inserted)
        for file in self.aside or ():
            file.close()


def edit_turns(turns: list[tuple], codes: bytes, end: int) -> Iterator[tuple]:
    """The turns with their edits, which lead to the place ``end``."""
    chosen = bytearray(len(turns))
    for i in reversed(range(len(turns))):
        chosen[i] = codes[4 * i + end]
        end = chosen[i] >> 4
    for turn, code in zip(turns, chosen):
        place, inserted, edit = code >> 4, code >> 2 & 3, "KRD"[code & 3]
        yield from insertions(place, inserted)
        yield (*turn, edit, DUE[after_inserting(place, inserted)][1] if edit == REROLE else turn[1])


def insertions(place: int, times: int) -> Iterator[tuple]:
    for _ in range(times):
        place, role = DUE[place]
        yield None, None, "", None, INSERT, role


def faults(conversation: str, turn: str, role: str, text: str) -> Column:
    """The first of these that holds for a turn: blank (nothing but white space),
    duplicate (an earlier turn has the same role and text), truncated (the last
    character but white space is no full stop, exclamation or question mark)."""
    same = Window.partitionBy(conversation, role, text).orderBy(F.col(turn).asc_nulls_first())
    return (
        F.when(~F.col(text).rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.col(text).rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )


def repair(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn with its edit, and the turns inserted, in order within each conversation.

    Columns: ``conversation``, ``turn``, ``role`` and ``text`` as in ``rows`` (null
    ``turn`` and ``role`` for inserted turns), ``fault`` (see ``faults``), ``edit``
    (K, R, D or I) and ``new_role``.  The repaired conversation is what is left
    without deleted turns.  Turns without a number come first; turns with the same
    number are ordered by role and text.  A null role or text counts as empty, and
    rows without a conversation are one conversation.  Other columns are left out.

    The rows of a conversation stay together and in order, in one partition.
    """
    names = [conversation, turn, role, text]
    given = [F.col(conversation), F.col(turn).cast("long"), *(F.coalesce(F.col(c), F.lit("")) for c in (role, text))]
    keyed = rows.select(*(c.alias(n) for c, n in zip(given, ("c", "t", "r", "x")))).withColumn("fault", faults("c", "t", "r", "x"))
    ordered = keyed.repartition("c").sortWithinPartitions("c", F.col("t").asc_nulls_first(), "r", "x")
    kind = rows.schema[conversation].dataType

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple] = []
        for key_type, key, turns in by_conversation(batches):
            for edited in turns:
                pending.append((key, *edited))
                if len(pending) >= BATCH_ROWS:
                    yield record_batch(pending, key_type, _EDITED)
                    pending = []
        if pending:
            yield record_batch(pending, key_type, _EDITED)

    edited = ordered.mapInArrow(edits, f"c {kind.simpleString()}, {_EDITED}")
    return edited.toDF(*names, "fault", "edit", "new_role")


def record_batch(rows: list[tuple], key_type: pa.DataType, columns: str) -> pa.RecordBatch:
    """``rows`` of a key and ``columns`` (names and types as in SQL)."""
    fields = [c.split() for c in columns.split(", ")]
    types = [key_type, *(pa.int64() if kind == "bigint" else pa.string() for _, kind in fields)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["c", *(name for name, _ in fields)])


def groups(batches: Iterable[pa.RecordBatch], start, add) -> Iterator[tuple[pa.DataType, object, object]]:
    """What ``start`` gives for each key (first column) of sorted rows, after ``add`` of each row."""
    key = current = None
    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(1, batch.num_columns)]
        for c, row in zip(batch.column(0).to_pylist(), zip(*columns)):
            if current is None or c != key:
                if current is not None:
                    yield batch.column(0).type, key, current
                key, current = c, start()
            add(current, row)
    if current is not None:
        yield batch.column(0).type, key, current


def by_conversation(batches: Iterable[pa.RecordBatch], held: int = HELD_TURNS) -> Iterator[tuple[pa.DataType, object, Iterator[tuple]]]:
    """Each conversation of sorted rows, with its edited turns."""
    for key_type, key, conversation in groups(batches, lambda: Conversation(held), Conversation.add):
        yield key_type, key, conversation.edited()


class Summary:
    """Counts of one repaired conversation, its edits and the SHA-256 of what is left."""

    def __init__(self):
        self.numbers: list[int] = []  # first and last turn number
        self.distinct = self.illegal = self.cost = 0
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.before: str | None = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.any_left = False

    def add(self, row: tuple) -> None:
        turn, role, text, fault, edit, new_role = row
        self.audit.append(edit)
        self.cost += COSTS[edit] + (fault == TRUNCATED and edit != DELETE)
        if edit != INSERT:
            if turn is not None and turn not in self.numbers[1:]:
                self.numbers = [*self.numbers[:1], turn] if self.numbers else [turn, turn]
                self.distinct += 1
            if fault:
                self.faults[fault] += 1
            if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = role[:1]
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.any_left else ''}{new_role}:{text}".encode())
            self.any_left = True

    def row(self) -> tuple:
        gaps = self.numbers[1] - self.numbers[0] + 1 - self.distinct if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def summarise(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair`` returned.

    ``gaps`` are missing turn numbers, ``illegal`` neighbouring turns whose roles don't
    follow each other, ``audit`` the edits in order.  Read without another shuffle.
    """
    conversation = repaired.schema.fields[0]

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        for key_type, key, summary in groups(batches, Summary, Summary.add):
            done.append((key, *summary.row()))
            if len(done) >= BATCH_ROWS:
                yield record_batch(done, key_type, _SUMMARY)
                done = []
        if done:
            yield record_batch(done, key_type, _SUMMARY)

    found = repaired.mapInArrow(summaries, f"c {conversation.dataType.simpleString()}, {_SUMMARY}")
    return found.withColumnRenamed("c", conversation.name)
