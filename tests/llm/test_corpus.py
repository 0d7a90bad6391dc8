"""Corpus operators against plain definitions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dentlake.llm import bpe, decontaminate, html_text, jobs, language, line_dedup, nearest, passages, repeats, simhash, token_counts
from dentlake.llm.components import connected_components
from dentlake.llm.suffix_order import suffix_order

RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choice("abcdefghijklm") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n: int, rng: random.Random = RNG) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


SHARED, LINE = prose(80), prose(14)
#: Null, empty and blank texts, repeated rows, near copies, a very long word and a long text.
TEXTS = [
    None, "", " \n\t ", "one two", SHARED, SHARED, f"{prose(30)}\n{SHARED}\n{prose(9)}", SHARED.replace(" ", " x ", 1),
    f"{LINE}\n{prose(12)}", f"{prose(12)}\n{LINE} more", f"{prose(12)}\n{LINE}", "z" * 3000, prose(6000), "Ünïcödé 日本語 😀 text", "A-b.C 12",
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns named like some that operators use."""
    rows = [(i, t, "x", "y", i % 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, id string, n int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return jobs.tokenizer(spark)


@pytest.fixture(scope="module")
def encodings():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE), "rb") as f:
        ranks = bpe.parse_ranks(f.read())
    return bpe.Encoder(ranks), tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(exclude_categories=["Cs"])) | st.text("aab e'sl\n\x1c\xa0日ü"))
def test_tokens_are_those_of_the_public_encoder(encodings, text):
    own, public = encodings
    packed = own.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == public.encode_ordinary(text)
    assert bpe.decode(own.transducer.tokens, packed, part=1) == text


def test_long_texts_have_the_tokens_they_have_at_once(encodings, monkeypatch):
    own, public = encodings
    texts = ["".join(RNG.choice([" ", "  ", "\n", " \n ", "'s", "ab", "7", "ü", "--", "\xa0"]) for _ in range(200)) for _ in range(50)]
    monkeypatch.setattr(bpe, "PART_CHARS", 5)
    for text in texts:
        assert len(list(bpe.parts(text))) > 5
        assert np.frombuffer(own.encode(text), "<u4").tolist() == public.encode_ordinary(text)


@given(data=st.binary(max_size=12), cuts=st.lists(st.integers(0, 12)))
def test_text_decoded_in_parts_is_the_text_decoded_at_once(data, cuts):
    stream, edges = bpe.Utf8Stream(), [0, *sorted(cuts), len(data)]
    parts = [stream.feed(data[a:b]) for a, b in zip(edges, edges[1:]) if a <= b]
    assert "".join(parts) + stream.finish() == data.decode("utf-8", "replace")


def test_columns_are_encoded_and_decoded(docs, tokenizer):
    got = docs.withColumn("ids", tokenizer.encode(F.col("text"))).withColumn("back", tokenizer.decode(F.col("ids"))).collect()
    assert len(got) == len(TEXTS) and all(r.back == (r.text or "") for r in got)


def test_totals_hold_for_every_limit(spark):
    lengths = [0, 3, 3, 5, 9000, 9000, 4096]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n long"), F.col("n"))
    rows = {r.n_tokens: r for r in token_counts.totals_by_limit(histogram).collect()}
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        assert row.tokens_kept == sum(min(n, limit) for n in lengths)
        assert (row.docs_at_most, row.tokens_at_most) == (sum(n <= limit for n in lengths), sum(n for n in lengths if n <= limit))
    assert token_counts.totals_by_limit(histogram.limit(0)).count() == 0


def test_fingerprints_follow_the_majority_of_shingles(docs):
    text = "The cat SAT on a mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(4)]
    assert simhash.fingerprint_text(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint_text(None) == simhash.fingerprint_text(" \n") == 0


def test_near_fingerprints_are_joined_by_chains(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):  # chains and dense groups
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(0, 4)):
            value ^= 1 << bit
        values.append(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    df = spark.createDataFrame(list(enumerate(signed)), "doc long, print long")
    assert {r.doc: r.component_id for r in simhash.near_groups(df, "doc", "print").collect()} == dict(enumerate(group))
    assert simhash.near_groups(df.limit(0), "doc", "print").count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    want = {i: 0 for i in range(51)} | {100: 100, 101: 100}
    assert dict(map(tuple, connected_components(links, "a", "b").collect())) == want


def test_repeated_lines_go_but_for_the_first(docs):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, "doc_id", "text").collect()}
    assert len(got) == len(TEXTS) and got[0].text is None and got[3].text == "one two"
    assert got[4].text == SHARED and got[5].text == got[7].text == ""
    assert SHARED not in got[6].text and got[6].n_removed_lines == 1
    assert got[8].text == TEXTS[8] and [got[i].text for i in (9, 10)] == [TEXTS[i].split("\n")[0] for i in (9, 10)]
    assert line_dedup.drop_repeated_lines(docs.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize("shortest, longest", [(3, 12), (21, 90)])
def test_lines_one_word_apart_are_found_wherever_the_word_is(spark, shortest, longest):
    rng = random.Random(8)
    lines: list[list[str]] = [rng.choices("ab", k=rng.randint(shortest, longest)) for _ in range(12)]
    for _ in range(150):  # made-up lines: earlier ones with up to two words changed, so that words repeat
        words = list(rng.choice(lines))
        for _ in range(rng.randint(0, 2)):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 1)] = rng.choices("abcde", k=rng.randint(0, 1))
        lines.append(words)

    def near(a: list[str], b: list[str]) -> bool:
        if len(a) < len(b):
            a, b = b, a
        if a == b:
            return True
        if len(b) < 5:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))

    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "id long, t string").repartition(3)
    gone = {r.id for r in line_dedup.repeated_lines(docs, "id", "t").collect()}
    assert gone == {i for i, words in enumerate(lines) if any(near(words, earlier) for earlier in lines[:i])}


def test_a_line_with_the_same_word_pairs_in_another_order_hides_no_near_line(spark):
    # Made-up lines: the first has the pairs of the second, in another order.
    start, end = [f"s{i}" for i in range(12)], [f"e{i}" for i in range(12)]
    first, second = start + "p y q p x q".split() + end, start + "p x q p y q".split() + end
    lines = [first, second, second[:-3] + ["new"] + second[-2:], [f"w{i}" for i in range(30_000)]]
    lines.append(lines[-1][:20_000] + lines[-1][20_001:])
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "id long, t string")
    assert {r.id for r in line_dedup.repeated_lines(docs, "id", "t").collect()} == {2, 4}


def test_short_lines_and_lines_without_spaces_go_and_blank_ones_stay(spark):
    # Made-up texts.
    texts = ["All rights kept.\n\none\n日本語の長い行です", "one\n\n \t\nnew\nAll rights kept.\n日本語の長い行です", "a b c d e\n\na b x d e\na b x d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "i long, t string")
    got = {r.i: r.t for r in line_dedup.drop_repeated_lines(docs, "i", "t").collect()}
    assert got == {0: texts[0], 1: "\n \t\nnew", 2: "a b c d e\n\na b x d"}


def test_exact_search_finds_what_comparing_all_finds(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 8)).round(1).astype("f4")
    vectors[100:160] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    df = spark.createDataFrame(rows, "v long, e array<float>")
    got: dict = {}
    for r in nearest.nearest(df, "v", "e", F.col("v") % 20 == 0, k=5, factor=1.0, shard_rows=200).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    exact = vectors.astype("f8") @ vectors.astype("f8").T
    for q in range(0, 600, 20):
        best = sorted((-round(s, 9), i) for i, s in enumerate(exact[q]) if i != q)[:5]
        assert got[q] == [(i, -s) for s, i in best]
    assert nearest.nearest(df.limit(0), "v", "e", F.lit(True)).count() == 0


def test_vectors_are_compared_with_those_of_their_length(spark):
    rows = [(i, [float(i), 1.0], "x") for i in range(1, 30)] + [(i, [1.0, 2.0, float(i)], "x") for i in range(50, 53)] + [(99, [1.0], "x")]
    df = spark.createDataFrame(rows, "v long, e array<double>, id string").repartition(3)
    got: dict = {}
    for r in nearest.nearest(df, "v", "e", F.lit(True), k=2, factor=1.0, shard_rows=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[3] == [29, 28] and got[29] == [28, 27] and got[50] == [52, 51] and 99 not in got


def test_most_neighbours_are_found_with_the_usual_factor(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(20, 16))[rng.integers(20, size=3000)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "v long, e array<double>")
    got: dict = {}
    for r in nearest.nearest(df, "v", "e", F.col("v") % 50 == 0, shard_rows=1000).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert np.mean([len(got[q] & set(np.argsort(-scores[q])[:20].tolist())) / 20 for q in range(0, 3000, 50)]) >= 0.9


def test_languages_are_told_apart_on_texts_not_learned_from(spark):
    words = {"aa": "la le un que est pour", "bb": "der die und ist nicht für", "cc": "the of and is for with"}
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(words[k].split(), k=30)), k) for i, k in enumerate(list(words) * 30)]
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ½ ² ① !", "bb"), (902, "the of", None)], "i long, t string, k string")
    model = language.train(language.training_words(df.where("i < 45"), "t", "k"), steps=80)
    got = df.where("i >= 45").select("i", "k", language.predict_language(F.col("t"), model).alias("p")).collect()
    assert all(r.p.language == r.k and 0 < r.p.score <= 1 for r in got if r.i < 900)
    assert {r.i: r.p.language for r in got if r.i >= 900} == {900: "und", 901: "und", 902: "cc"}
    unlearned = language.train(language.training_words(df.limit(0), "t", "k"))
    assert df.select(language.predict_language(F.col("t"), unlearned).alias("p")).where("p.language != 'und'").count() == 0


def test_benchmark_passages_are_found_and_removed(spark, docs):
    inside = " ".join(SHARED.split()[20:35])
    items = spark.createDataFrame([(1, inside.upper()), (2, "one, TWO"), (3, None), (4, "..."), (None, "b c 12")], "item long, words string")
    found = {r.doc_id: r.hits for r in decontaminate.find_passages(docs, "text", items, "item", "words").collect()}
    spans = {i: [tuple(s) for s in h.spans] for i, h in found.items()}
    assert spans[4] == [(20, 34)] and found[4]["items"] == ["1"] and spans[3] == [(0, 1)] and found[3]["items"] == ["2"]
    assert spans[14] == [(1, 3)] and found[14]["items"] == [] and found[0].n_words == 0 and spans[12] == []
    left = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, "text", items, "item", "words").collect()}
    assert 3 not in left and inside not in left[4] and left[12] == TEXTS[12] and left[0] is None


def test_passages_are_cut_in_one_python_step(spark, monkeypatch):
    """Every further step would take a Python worker of its own for each task."""
    monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", 30)
    df = spark.createDataFrame([(1, "é one TWO, three ü. 4 five six, seven end"), (2, "é"), (3, None), (4, "five")], "i long, t string")
    items = spark.createDataFrame([(1, "one two three"), (2, "three ü 4"), (3, "six seven"), (4, "five five five"), (5, "seven x")], "item long, words string")
    left = decontaminate.remove_passages(df, "t", items, "item", "words", max_share=0.9)
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert {r.i: r.t for r in left.collect()} == {1: "é  five  end", 2: "é", 3: None, 4: "five"}


@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffixes_are_in_lexicographic_order(symbols):
    assert suffix_order(np.array(symbols, "i8")).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_repeated_strings_go_in_all_places(docs):
    data, size = [(t or "").encode() for t in TEXTS], repeats.LENGTH
    seen: dict = {}
    for d in data:
        for i in range(len(d) - size + 1):
            seen[d[i : i + size]] = seen.get(d[i : i + size], 0) + 1
    for row in repeats.drop_repeated_strings(docs, "doc_id", "text").collect():
        d = data[row.doc_id]
        gone = {i + k for i in range(len(d) - size + 1) if seen[d[i : i + size]] > 1 for k in range(size)}
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(bytes(b for i, b in enumerate(d) if i not in gone)).digest()
        assert row.n_spans == sum(i - 1 not in gone for i in gone)
    assert repeats.drop_repeated_strings(docs.limit(0), "doc_id", "text").count() == 0


def test_no_task_sorts_all_regions_of_a_common_string(spark, monkeypatch):
    rng = random.Random(7)
    texts = [f"{prose(30, rng)} {SHARED[:300]} {prose(5, rng)}" for _ in range(350)]
    compare, most = repeats._compare_regions, 300
    monkeypatch.setattr(repeats, "SORTED_REGIONS", most)

    def compare_few(batches):
        batches = list(batches)
        cores = [core for batch in batches for core in batch.column("core").to_pylist()]
        assert all(cores.count(core) <= most for core in set(cores))
        return compare(iter(batches))

    monkeypatch.setattr(repeats, "_compare_regions", compare_few)
    rows = repeats.drop_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "i long, t string"), "i", "t").collect()
    data, seen = [t.encode() for t in texts], {}
    for d in data:
        for i in range(len(d) - repeats.LENGTH + 1):
            seen[d[i : i + repeats.LENGTH]] = seen.get(d[i : i + repeats.LENGTH], 0) + 1
    for row in rows:
        d = data[row.i]
        gone = {i + k for i in range(len(d) - repeats.LENGTH + 1) if seen[d[i : i + repeats.LENGTH]] > 1 for k in range(repeats.LENGTH)}
        assert row.kept == bytes(b for i, b in enumerate(d) if i not in gone) and row.n_spans == 1


def covered(rows) -> dict[int, set[int]]:
    """The words of each text that are part of a passage."""
    found: dict = {}
    for r in rows:
        found.setdefault(r[0], set()).update(range(r.word, r.word + r.n_words))
    return found


def test_recurring_passages_are_found_and_the_first_stays(docs):
    rows = passages.repeated_passages(docs, "doc_id", "text").collect()
    assert {r.doc_id for r in rows} == {4, 5, 6, 7}
    assert {(r.doc_id, r.removed) for r in rows} >= {(4, False), (5, True), (6, True)} and all(r.first_id == 4 for r in rows if r.doc_id < 6)
    found = covered(rows)
    assert found[4] == found[5] == set(range(80))
    assert set(range(45, 95)) <= found[6] <= set(range(30, 110))
    assert passages.repeated_passages(docs.limit(0), "doc_id", "text").count() == 0


def test_passages_are_found_wherever_their_lines_break_and_with_changes(spark):
    rng = random.Random(6)
    words = prose(108, rng).split()
    wrapped = lambda w, n: "\n".join(" ".join(w[i : i + n]) for i in range(0, len(w), n))
    changed = [*words[:40], "other", *words[41:77], "words", *words[78:]]
    texts = [f"{prose(50, rng)}\n{wrapped(words, 12)}", wrapped(changed, 17), f"{prose(45, rng)} {' '.join(words[20:75])} {prose(45, rng)}", " ".join(words[:9]), prose(300, rng)]
    found = covered(passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "i long, t string"), "i", "t").collect())
    assert set(found) == {0, 1, 2}
    assert len(found[0]) > 80 and len(found[1]) > 65 and len(found[2]) > 25
    assert found[0] <= set(range(50, 158)) and found[2] <= set(range(45, 100))


def test_paragraphs_are_alike_from_a_similarity_on(spark):
    rng, rows, sets = random.Random(9), [], []
    for i in range(60):  # made-up sets of shingles: earlier ones with some replaced
        one = set(rng.choice(sets)) if i > 5 else {rng.getrandbits(32) for _ in range(60)}
        for old in rng.sample(sorted(one), rng.randint(0, 12)):
            one = one - {old} | {rng.getrandbits(32)}
        sets.append(one)
        hashes = np.array(sorted(one), "u4")
        rows.append((i, 0, 60, i, [1], bytearray(hashes.tobytes())))  # one band for all, so that all are compared
    df = spark.createDataFrame(rows, "id long, word int, n_words int, name long, bands array<long>, shingles binary")
    group = list(range(60))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.id: (r.first_id, r.removed) for r in passages.near_paragraphs(df, 0.8).collect()}
    assert got == {i: (g, g != i) for i, g in enumerate(group) if group.count(g) > 1}


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    story = "<h1>Title &amp; more</h1><p>First  paragraph,\nwhich is <b>long</b> enough to be told from a menu or a notice.<p>Short."
    around = "<nav><a href=/>Home</a></nav>{}<aside>Other stories you may like to read after this one.</aside><footer>&copy; us</footer>"
    marked = around.format(f"<article>{story}</article>")
    plain = around.format(f"<div id=content>{story}<form>Mail <button>Send</button></form></div><div class='comments'><p>I liked this very much, thank you for it!</div>")
    weights = html_text.learn([marked] * 5)
    want = "Title & more\nFirst paragraph, which is long enough to be told from a menu or a notice.\nShort."
    df = spark.createDataFrame([(marked,), (plain,), (None,), ("",), ("<p",)], "page string")
    assert [r[0] for r in df.select(html_text.extract_text(F.col("page"), weights)).collect()] == [want, want, "", "", ""]


def test_deeply_nested_pages_take_no_long_time():
    page = "<div>" * 100_000 + "<p>A text that is long enough to count as a paragraph.</i></p>" + "</section></div>" * 100_000
    assert len(html_text.parse(page)) > 100_000
