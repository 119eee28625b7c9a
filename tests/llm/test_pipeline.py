"""Every stage of the corpus pipeline on made-up documents with nulls, repeated rows and copies, and on empty tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(60)]
    texts += [texts[3], texts[3] + " end", texts[5], None, None, "", " ", "one two"]
    rows = [(i, t, "en", rng.choice(["a", "b", None]), len(t or "")) for i, t in enumerate(texts)]
    return [*rows, *rows[10:14], (2, "another text under the same id", None, None, 30), (None, texts[7], None, "a", 1)]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] % 4 > 0)) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(autouse=True)
def _tokenizer():
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")):
        pytest.skip("TOKENIZER_DIR holds no tokenizer")


def test_near_copies_leave_one_row_of_each(spark, rows, tables):
    got = sorted((r[0], r[1]) for r in STAGES["near copies"](spark, spark.createDataFrame(rows, SCHEMA), tables).collect() if r[0] is not None and r[1])
    copies = {60, 61, 62}
    assert got == sorted({(r[0], r[1]) for r in rows if r[0] is not None and r[1] and r[0] not in copies})


@pytest.mark.parametrize("name", list(STAGES))
def test_stages_take_odd_rows_and_empty_tables(spark, rows, tables, name):
    docs = spark.createDataFrame(rows, SCHEMA)
    result = STAGES[name](spark, docs, tables)
    if name != "packing":
        assert result.columns == docs.columns
    assert result.count()
    assert STAGES[name](spark, docs.limit(0), tables).count() == 0


def test_all_stages_in_a_row(spark, rows, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {r["doc_id"] for r in pieces} <= {r[0] for r in rows}
    assert not {60, 62} & {r["doc_id"] for r in pieces} or not {3, 5} <= {r["doc_id"] for r in pieces}
