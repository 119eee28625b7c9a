"""Corpus operators on small made-up documents, against plain-Python statements of the same rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from redress.llm import jaccard, mixing, packing, quality, repeats, scoring

SCHEMA = "doc_id long, text string, source string, n_chars long, `bucket` int, `size` string"


def words(text):
    return [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]


@pytest.fixture(scope="module")
def rows():
    """Random texts with near and exact copies, shared passages, and odd rows: null, empty, blank, short, very long."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéXY", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(120)]
    passage = " ".join(rng.choices(vocabulary, k=20))
    for i in range(40):
        copy = texts[i % 8].split(" ")
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [f"{texts[i]} {passage}\n{texts[i + 1]}" for i in range(0, 60, 3)]
    texts += [None, "", " \t\n", "one", "one two", "ONE two", "x\x1fy z", " ".join(rng.choices(vocabulary, k=60_000))]
    order = rng.sample(range(1000), len(texts))
    return [(i, t, rng.choice(["a", "b", "é", None]), len(t or ""), 1, "x") for i, t in zip(order, texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_copies_equal_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_copies(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 20


def test_repeats_equal_a_full_index(docs, rows):
    first = {}
    for i, text, *_ in sorted(rows):
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    got = {r["doc_id"]: r for r in repeats.passage_digests(docs).collect()}
    cleaned = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    assert cleaned.keys() == got.keys() == {r[0] for r in rows}
    for i, text, source, *_ in rows:
        w = words(text)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        left = [x for j, x in enumerate(w) if j not in gone]
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert got[i]["kept_sha256"] == hashlib.sha256(" ".join(left).encode()).hexdigest()
        assert words(cleaned[i]["text"]) == left and cleaned[i]["source"] == source
        if not gone:
            assert cleaned[i]["text"] == text


def test_short_copies_next_to_each_other(spark):
    passage, other = (" ".join(f"{c}{i}" for i in range(13)) for c in "vw")
    texts = [passage, passage, passage, f"before it {other}", f"{other} after it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    left = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(docs).collect()}
    assert left == {0: passage, 1: "", 2: "", 3: texts[3], 4: "after it"}


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_the_formula(docs, rows, order):
    tokens = {i: ["$", *words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "$"] for i, t, *_ in rows}
    out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter()
    for i, t in tokens.items():
        if i not in out:
            counts.update(tuple(t[k - n + 1 : k + 1]) for k in range(1, len(t)) for n in range(1, order + 1) if k >= n - 1)
    one = {gram[0]: n for gram, n in counts.items() if len(gram) == 1}
    total, kinds, times = sum(one.values()), len(one), Counter(one.values())
    discount = (times[1] + 1) / (times[1] + 2 * times[2] + 2)

    def chance(context, token):
        if not context:
            return (one[token] - discount if token in one else discount * kinds) / total
        seen = one["$"] if context == ("$",) else counts[context]
        return (counts[*context, token] + 5 * chance(context[1:], token)) / (seen + 5)

    for r in scoring.score_documents(docs, order=order, prior=5.0).collect():
        t = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] in out, len(t) - 1, total)
        assert r["n_known"] == sum(x in one for x in t[1:])
        assert r["base_score"] == pytest.approx(sum(math.log10((one.get(x, 0) + 1) / (total + kinds + 1)) for x in t[1:]))
        assert r["score"] == pytest.approx(sum(math.log10(chance(tuple(t[max(k - order + 1, 0) : k]), t[k])) for k in range(1, len(t))))


def test_mix_meets_its_targets(docs, rows):
    got = mixing.mix_sources(docs).toPandas()
    assert sorted(got["doc_id"]) == sorted(r[0] for r in rows)
    by_id = {i: len(words(t)) for i, t, *_ in rows}
    assert (got["size"] == got["doc_id"].map(by_id)).all() and (got["taken"] <= 2 * got["size"]).all()
    sources = got.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"), largest=("size", "max"))
    assert sources["target"].sum() == pytest.approx(1.5 * sum(by_id.values()))
    assert ((sources["taken"] - sources["target"]).abs() <= sources["largest"] / 2 + 1).all()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r["text"])) for r in mixed.collect()) == got["taken"].sum()


def test_packing_keeps_every_token(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR holds no tokenizer")
    plain = tokenizers.Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path).toPandas()
    for i, text, *_ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        own = got[got.doc_id == i].sort_values("piece")
        assert own["start"].tolist() == list(range(0, len(ids), 4096)) and own["length"].sum() == len(ids)
        assert own["ids_crc32"].tolist() == [zlib.crc32(np.array(ids[a : a + 4096], "<u4").tobytes()) for a in own["start"]]
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= 4096
    assert got["sequence_id"].nunique() <= math.ceil(got["length"].sum() / 4096) + 1


def test_quality_is_learned_from_texts(spark):
    # Made-up labels: texts full of signs are bad.
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choices(["plain", "words", "of", "a", "text"], k=30)) + (" $$$ !!! ###" * 8 if i % 3 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*texts, (9001, None), (9002, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in texts], "doc_id long, quality int")
    got = [r for r in quality.score_quality(docs, labels).collect()]
    assert len(got) == 602 and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 9000]
    assert np.mean([r["predicted"] == int(r["doc_id"] % 3 > 0) for r in held]) > 0.95


@pytest.mark.parametrize("run", [
    jaccard.near_copies, repeats.remove_repeats, repeats.passage_digests, scoring.score_documents, mixing.mix_sources, mixing.mixed_documents,
    lambda docs: quality.score_quality(docs, docs.select("doc_id", F.lit(1).alias("quality"))),
    lambda docs: packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))])
def test_empty_tables_and_null_ids(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).collect() == []
    odd = [(None, "a b c " * 9, None, None, None, None), (1, "a b c " * 9, None, None, None, None), (1, "a b c " * 9, None, None, None, None)]
    run(spark.createDataFrame(odd, SCHEMA)).collect()
