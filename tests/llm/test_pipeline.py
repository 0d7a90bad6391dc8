"""The stages that prepare a corpus, and the digests that corpus jobs return.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from dentlake.llm import bpe, jobs, repeats

RNG = random.Random(21)
LANGUAGES = {"aa": "la le un que est pour dans avec".split(), "bb": "der die und ist nicht für mit auf".split()}


def prose(language: str, n: int) -> str:
    return " ".join("".join(RNG.choices(LANGUAGES[language], k=2)) for _ in range(n))


ITEM, LINE = prose("aa", 12), prose("bb", 9)
PASSAGE = prose("aa", 60)
TEXTS = [
    (None, "aa"), ("", None), (" \n ", "bb"), ("12 ½ !", "aa"), *((prose(k, 40), k) for k in ("aa", "bb") * 20),
    (f"{prose('aa', 30)}\n{ITEM} {prose('aa', 30)}", "aa"), (PASSAGE, "aa"), (PASSAGE, "aa"), (PASSAGE.replace(" ", "  ", 1), None),
    (f"{LINE}\n{prose('bb', 20)}", "bb"), (f"{prose('bb', 20)}\n{LINE}", "bb"), (prose("bb", 30_000), "bb"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables with odd texts, and columns named like some that the stages use."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, language, "s", len(text or ""), "x") for i, (text, language) in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def run_stage(spark, tables, name, docs=None):
    docs = spark.read.parquet(f"{tables}/documents.parquet") if docs is None else docs
    left = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    assert name == "token ids" or left.columns == docs.columns
    return {r.doc_id: r for r in left.collect()}


def test_texts_in_no_language_go(spark, tables):
    left = run_stage(spark, tables, "known languages")
    assert set(left) == set(range(4, len(TEXTS)))


def test_repeated_lines_go(spark, tables):
    left = run_stage(spark, tables, "repeated lines")
    first = next(i for i, (t, _) in enumerate(TEXTS) if t and t.startswith(LINE))
    assert left[first].text == TEXTS[first][0]
    assert LINE not in left[first + 1].text and left[first + 1].n_chars == len(left[first + 1].text)
    assert {0, 1} <= set(left) and left[0].text is None


def test_one_of_near_documents_stays(spark, tables):
    left = run_stage(spark, tables, "near documents")
    same = [i for i, (t, _) in enumerate(TEXTS) if t and t.split() == PASSAGE.split()]
    assert len(same) == 3 and [i in left for i in same] == [True, False, False]
    assert [i in left for i in range(4)] == [True, False, False, True]  # texts without words are alike
    assert len(left) == len(TEXTS) - 4


def test_benchmark_passages_go(spark, tables):
    left = run_stage(spark, tables, "benchmark passages")
    assert len(left) == len(TEXTS) and not any(ITEM in (r.text or "") for r in left.values())
    assert sum(r.text != TEXTS[i][0] for i, r in left.items()) == 1


def test_token_ids_decode_to_the_text(spark, tables):
    left = run_stage(spark, tables, "token ids")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE), "rb") as f:
        tokens = {rank: token for token, rank in bpe.parse_ranks(f.read()).items()}
    assert all(bpe.decode(tokens, r.ids) == (TEXTS[i][0] or "") and 4 * r.n_tokens == len(r.ids) for i, r in left.items())


def test_all_stages_run_on_odd_and_on_empty_tables(spark, tables, tmp_path):
    ids = {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(range(4, 44)) <= ids and not ids & {0, 1, 2, 3}
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_jobs_return_digests_of_what_the_operators_find(spark, tables):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE), "rb") as f:
        public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(f.read()), special_tokens={})
    for r in jobs.encode_documents(spark, tables).collect():
        text = TEXTS[r.doc_id][0] or ""
        ids = np.array(public.encode_ordinary(text), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    for r in jobs.drop_repeated_strings(spark, tables).collect():
        data = (TEXTS[r.doc_id][0] or "").encode()
        assert r.n_bytes == len(data) and (r.n_removed > 0) == (r.n_spans > 0)
        if not r.n_removed:
            assert r.kept_sha256 == hashlib.sha256(data).hexdigest()
        elif data == PASSAGE.encode():
            assert (r.n_removed, r.n_spans) == (len(data), 1) and len(data) > repeats.LENGTH
