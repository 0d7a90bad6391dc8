"""Lexical search, conversation repair and personal data against plain definitions.

All rows, with their chat turns, addresses and numbers, are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dentlake.llm import conversations, lexical, personal_data

RNG = random.Random(11)
WORDS = [f"{a}{b}" for a in "bdfgk" for b in ("a", "e", "io", "Ü", "7")]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))], k=n))


TEXTS = [None, "", " .,!", "ba BA ba-ba", *(prose(RNG.choice([1, 5, 30, 200])) for _ in range(150)), *["same words ba be"] * 30, prose(20_000)]
QUERIES = [None, "", "nothing here is known", "ba", prose(6), prose(40), "same BA same", prose(3000)]


def ranked(texts, query: str | None, top: int) -> list[tuple[int, int]]:
    """Document numbers with their scores, best first, by the formula itself."""
    def terms(text):
        return Counter(w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or ""))

    docs = {i: t for i, text in enumerate(texts) if (t := terms(text))}
    length, having = sum(t.total() for t in docs.values()), Counter(w for t in docs.values() for w in t)
    found = []
    for i, doc in docs.items():
        m, score = 75 + 25 * doc.total() * len(docs) // length, 0
        for word, times in terms(query).items():
            weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * having[word] + 1)))
            score += times * weight * (10**9 * doc[word] // (1000 * doc[word] + 12 * m)) if word in doc else 0
        found += [(-score, i)] if score > 0 else []
    return [(i, -score) for score, i in sorted(found)[:top]]


def test_search_returns_the_best_documents(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n string").repartition(4)
    queries = spark.createDataFrame([*enumerate(QUERIES), (3, "ba")], "item_id int, text string")
    rows = lexical.search(docs, "doc_id", "text", queries, "item_id", "text", top=7).collect()
    for item, query in enumerate(QUERIES):
        mine = sorted((r["rank"], r["doc_id"], r["score"]) for r in rows if r["item_id"] == item)
        assert mine == [(n, *found) for n, found in enumerate(ranked(TEXTS, query, 7), 1)]


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "ba"), (None, "ba be"), (2, None)], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "be")], "item_id int, text string")
    assert lexical.search(docs.limit(0), "doc_id", "text", queries, "item_id", "text").count() == 0
    assert lexical.search(docs, "doc_id", "text", queries.limit(0), "item_id", "text").count() == 0
    assert [r["doc_id"] for r in lexical.search(docs, "doc_id", "text", queries, "item_id", "text").collect()] == [None]


def test_skipped_blocks_lose_no_document(monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK", 3)
    monkeypatch.setattr(lexical, "SEGMENT_ENTRIES", 40)
    scored = []
    take = lexical.Segment.scores
    monkeypatch.setattr(lexical.Segment, "scores", lambda self, docs, w: (scored.append(len(docs)), take(self, docs, w))[1])
    query = "bio kÜ k7 f7"
    numbers = {w: i for i, w in enumerate(lexical.words(query.encode()))}
    counted = lexical.count_terms(((t or "").encode() for t in TEXTS), numbers)
    n, terms = counted.field("n").to_numpy(), counted.field("terms").to_pylist()
    corpus = lexical.Corpus(int((n > 0).sum()), int(n.sum()))
    having = Counter(t for each in terms for t in each)
    weights = np.array([corpus.weight(having[t]) for t in range(len(numbers))])
    search = lexical.Search([dict.fromkeys(range(len(numbers)), 1)], weights, [0], 5)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(TEXTS))), *counted.flatten()], ["id", "n", "terms", "times"])
    matching = batch.filter(pa.array([bool(t) for t in terms]))
    parts = list(lexical.segments(iter([matching]), corpus, weights))
    assert len(parts) > 2
    for segment in parts:
        search.read(segment)
    assert list(zip(search.ids[0].tolist(), search.scores[0].tolist())) == ranked(TEXTS, query, 5)
    assert sum(scored) < matching.num_rows


NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest(turns: list[tuple]) -> tuple[int, str, list[tuple[str, str]]]:
    """Least cost, first edits in the alphabet and the turns left, of all edits there are."""

    @lru_cache(None)
    def best(i: int, place: str, inserted: int):
        options = [(0, "", ())] if i == len(turns) and place in ("", "a") else []

        def add(cost, edit, left, rest):
            if rest:
                options.append((cost + rest[0], edit + rest[1], left + rest[2]))

        if i < len(turns):
            _, role, text, fault = turns[i]
            add(3, "D", (), best(i + 1, place, 0))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                if role[:1] in NEXT[place]:
                    add(cut, "K", ((role, text),), best(i + 1, role[:1], 0))
                for new in {"user", "assistant"} & {r for r in ("user", "assistant") if r[0] in NEXT[place]}:
                    add(2 + cut, "R", ((new, text),), best(i + 1, new[0], 0))
        if inserted < 3:
            for new in (r for r in ("user", "assistant") if r[0] in NEXT[place]):
                add(2, "I", ((new, ""),), best(i, new[0], inserted + 1))
        return min(options) if options else None

    cost, audit, left = best(0, "", 0)
    return cost, audit, list(left)


@pytest.mark.parametrize("held", [1, 3, 1000])
def test_edits_are_the_cheapest_and_first_in_the_alphabet(held):
    for _ in range(400):
        turns = [
            (i, RNG.choice(["user", "assistant", "assistant", "system", "", "unknown", "tool"]), f"text {i}", RNG.choice([None, None, None, "blank", "truncated", "duplicate"]))
            for i in range(RNG.randint(1, 9))
        ]
        conversation = conversations.Conversation(held)
        for turn in turns:
            conversation.add(turn)
        edited = list(conversation.edited())
        cost, audit, left = cheapest(turns)
        assert "".join(e[4] for e in edited) == audit
        assert [(e[5], e[2]) for e in edited if e[4] != "D"] == left
        assert sum(conversations.COSTS[e[4]] + (e[3] == "truncated" and e[4] != "D") for e in edited) == cost
        assert [e[:4] for e in edited if e[4] != "I"] == turns


def test_conversations_are_repaired_in_order_of_their_turns(spark):
    rows = [
        (1, 2, "assistant", "Yes."), (1, 1, "user", "Well?"), (1, 5, "user", "So"), (1, 5, "user", "So"), (1, 7, "assistant", "\t"),
        (2, None, "system", "Be kind."), (2, 3, "assistant", "Hello."), (None, 1, None, None), (3, 1, "user", "Hi!"), (3, 2, "assistant", "Hi! \n"),
    ] + [(4, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(9000)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "id long, turn int, role string, text string, fault string").repartition(5)
    repaired = conversations.repair(df, "id", "turn", "role", "text")
    assert repaired.columns == ["id", "turn", "role", "text", "fault", "edit", "new_role"]
    got = {r.id: r for r in conversations.summarise(repaired).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].truncated, got[1].illegal) == (3, 1, 1, 1, 1)
    assert (got[1].audit, got[1].cost) == ("KKDDD", 9)
    assert (got[2].gaps, got[2].audit, got[2].cost) == (0, "KIK", 2)
    assert (got[3].audit, got[3].cost, got[None].audit, got[None].blank) == ("KK", 0, "D", 1)
    assert (got[4].audit, got[4].cost, got[4].gaps) == ("K" * 9000, 0, 0)
    assert conversations.summarise(conversations.repair(df.limit(0), "id", "turn", "role", "text")).count() == 0


STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_strict_spans_are_all_matches_that_pass():
    for _ in range(3000):
        text = "".join(RNG.choices(["a", "b.c", "@", "1", "25", "300", ".", "-", " ", "+", "(", "4111 1111 1111 1111", "+31 20 123 4567", "ü", "_"], k=RNG.randint(1, 14)))
        found = list(personal_data.strict_spans(text))
        for kind, pattern in STRICT.items():
            spans = [m.span() for m in re.finditer(pattern, text)]
            mine = [s[1:] for s in found if s[0] == kind]
            assert mine == [s for s in spans if s in mine]
            if kind == "email":
                assert mine == spans
            if kind == "ip":
                assert mine == [s for s in spans if max(map(int, text[slice(*s)].split("."))) <= 255]


def test_long_runs_take_no_long_time():
    for text in ("1" * 200_000, "z" * 200_000 + "@", "1.2." * 50_000, "+1" * 100_000, "a@b" * 60_000, "7 " * 100_000, ":1" * 100_000):
        personal_data.identifiers(text)


def test_patterns_around_known_numbers_find_others(spark):
    texts = [
        *(f"Questions? Call me at +31 20 123 45{i:02d} today." for i in range(8)),
        "Call me at 020 765 4321 today.", "please call me at 555-0199-22, thanks", "The order number is 020 765 9999 today", "Room 101 at 10:30", None, "",
    ]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hash string")
    rows = personal_data.find(docs, "doc_id", "text").select("doc_id", personal_data.in_order(F.col("known")).alias("known"), "found").collect()
    assert len(rows) == len(texts) and sum(r.known != "" for r in rows) == 8
    found = sorted((r.doc_id, *f) for r in rows for f in r.found)
    assert found == [(4, "phone", 11, 23), (4, "phone", 18, 29)]
    assert personal_data.find(docs.limit(0), "doc_id", "text").count() == 0
