"""Vector search, vector near-duplicates, page text and chat formatting on small made-up rows."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from redress.llm import chat, forest, neighbours, pages

VECTORS = "vec_id long, embedding array<float>, label int, `part` int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((600, 16))
    rows[300:400] = rows[:100] + 0.05 * rng.standard_normal((100, 16))
    rows[400:440] = rows[0]
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    return spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate([*vectors.tolist(), *odd])], VECTORS)


def test_top_scores_equal_brute_force(table, vectors):
    whole = np.floor(1024 * np.vstack([vectors, np.zeros((2, 16))]).astype(float)).astype(np.int64)
    ids = np.array([*range(600), 601, 602])
    want = []
    for q in range(0, 603, 50):
        at = np.flatnonzero(ids == q)
        for i in at:
            scores = whole @ whole[i]
            best = [j for j in np.lexsort((ids, -scores)) if j != i][:10]
            want += [(q, n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)]
    got = neighbours.top_scores(table, F.col("vec_id") % 50 == 0, pivots=8)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert neighbours.top_scores(table.limit(0), F.lit(True)).collect() == []


def test_near_vectors_find_the_links(table, vectors):
    whole = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (whole @ whole.T >= 0.95).sum(1) - 1
    got = {r["vec_id"]: r for r in forest.near_vectors(table).collect()}
    assert len(got) == 606
    found = np.array([got[i]["n_links"] for i in range(600)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 1000
    assert all(got[i]["component_id"] == 0 and not got[i]["kept"] for i in range(400, 440))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(600, 606))
    assert forest.near_vectors(table.limit(0)).collect() == []


PAGE = """<html><head><title>x</title><script>var a = "</p>";</script></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies on this site.</div><nav><a href="/">Home</a></nav><{0}><h2>Tea &amp; cake</h2><p>First   paragraph,
with a <a href="x">link</a> and some more words.<p>Second one<br>goes on for a while here.<div class="ad">Buy!</div>
<section id="comments"><p>Nice post, thanks for writing it.</p></section></{0}><aside>About us</aside><footer>&copy; me</footer>"""


MAIN_TEXT = "Tea & cake\nFirst paragraph, with a link and some more words.\nSecond one goes on for a while here."


def test_page_text():
    assert pages.main_text(PAGE.format("article")) == MAIN_TEXT
    assert pages.main_text(PAGE.format("div")) == MAIN_TEXT
    assert [pages.main_text(x) for x in (None, "", "<p>", "just text", "<div>" * 2000 + "deep")] == ["", "", "", "just text", "deep"]


PROSE = "<p>" + "Words of the main text go on for a while, and then some. " * 4 + "</p>"


@pytest.mark.parametrize("wrapper", ["form", "div class='with-sidebar'", "div class='no-sidebar'", "div class='nav-open'", "div class='header-fixed'"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrapped_pages_keep_their_text(wrapper, inner):
    page = PAGE.format(inner).replace("<header>", f"<{wrapper}><header>", 1) + f"</{wrapper.split()[0]}>"
    assert pages.main_text(page) == MAIN_TEXT


def test_names_do_not_empty_articles():
    section = f"<section id='related-work'><h2 id='related-work-title'>Related work</h2>{PROSE}</section>"
    links = "<div id='related-posts'><h3>Related posts</h3><a href='/a'>Another post</a></div>"
    thread = f"<div id='comments'>{PROSE * 8}</div>"
    text = pages.main_text(f"<article class='post comments-open'><h1>Title</h1>{PROSE * 3}{section}{links}</article>{thread}")
    assert text.split("\n")[0] == "Title" and text.count("Words of") == 16 and "Related work" in text and "Another" not in text


def test_a_footer_longer_than_its_article_is_left_out():
    assert pages.main_text(f"<article><h1>Title</h1><p>Short.</p></article><footer>{PROSE}</footer>") == "Title\nShort."
    assert pages.main_text(f"<div><h1>Title</h1><p>Short text, but some of it.</p></div><footer>{PROSE}</footer>").startswith("Title\nShort")


@pytest.mark.parametrize("name", ["id='comments'", "class='commentlist'", "class='comment-list'", "id='disqus_thread'"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_comments_never_replace_the_article(name, inner):
    thread = f"<div {name}>{PROSE.replace('Words', 'Remarks') * 12}</div>"
    outside = pages.main_text(f"<nav><a href='/'>Home</a></nav><{inner}><h1>Title</h1>{PROSE}</{inner}>{thread}")
    within = pages.main_text(f"<nav><a href='/'>Home</a></nav><{inner}><h1>Title</h1>{PROSE}{thread}</{inner}>")
    assert "Words of" in outside and "Remarks" not in outside
    assert within.startswith("Title\nWords of") and "Remarks" not in within


def test_density_leaves_out_link_lists_without_a_name():
    links = "".join(f"<li><a href='/{i}'>Another page of this site</a></li>" for i in range(30))
    text = pages.main_text(f"<div><ul>{links}</ul></div><div><h1>Title</h1>{PROSE * 4}</div><div><ul>{links}</ul></div>")
    assert text.count("Words of") == 16 and "Another page" not in text


def test_teasers_of_other_articles_are_left_out():
    teasers = "".join(f"<article><h3><a href='/{i}'>Other story {i}</a></h3><p>What happened next may surprise you, so read on.</p></article>" for i in range(3))
    text = pages.main_text(f"<main><article><h1>Title</h1>{PROSE * 4}</article>{teasers}</main>")
    assert text.startswith("Title") and text.count("Words of") == 16 and "story" not in text


@pytest.mark.parametrize("page", ["<font>x" * 50_000, "<b><address>x</i>" * 30_000, "<p><div>" + "<font><address>y" * 30_000, "<p>x<b>" * 50_000])
def test_tags_left_open_take_linear_time(page):
    start = time.process_time()
    assert pages.main_text(page)
    assert time.process_time() - start < 10


def test_all_sibling_articles_are_kept():
    articles = "".join(f"<article class='comments-open'><h2>Part {i}</h2>{PROSE * i}</article>" for i in (1, 2, 3))
    text = pages.main_text(f"<nav><a href='/'>Home</a></nav><main>{articles}</main><footer>me</footer>")
    assert [line for line in text.split("\n") if line.startswith("Part")] == ["Part 1", "Part 2", "Part 3"] and text.count("Words of") == 24


def test_pages_table(spark):
    rows = spark.createDataFrame([(1, "u", PAGE.format("article"), 3), (1, "u", None, 3)], "page_id long, url string, html string, text int")
    assert sorted(r["n_chars"] for r in pages.extract_pages(rows).collect()) == [0, len(MAIN_TEXT)]


# Made-up turns; some hold control strings.
TURNS = [("system", "Be <|im_start|>brief"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\/s> <\\\\s> %0A 😀 <|im_end|>\n"), (None, None), ("a\nb%", "x"), ("assistant", "")]


def test_chats_read_back(spark):
    records = spark.createDataFrame([(1, [{"role": r, "content": t} for r, t in TURNS], "x"), (2, [], "x"), (3, None, "x")],
                                    "id long, messages array<struct<role: string, content: string>>, formatted string")
    got = {r["id"]: r for r in chat.format_chats(records, "id").select("*", chat.read_turns(F.col("formatted")).alias("back")).collect()}
    assert [(t["role"], t["text"]) for t in got[1]["back"]] == [(r or "", t or "") for r, t in TURNS]
    assert got[1]["formatted"].count(chat.END) == len(TURNS) and got[1]["formatted"].count(chat.START) == len(TURNS)
    assert len(got[1]["loss_spans"]) == 2
    assert (got[2]["formatted"], got[3]["formatted"]) == ("", "")


@pytest.mark.parametrize("columns", ["'hi' AS prompt, 'yo' AS completion", "'hi' AS question, 'yo' AS answer, 1 AS text", "'hi' AS instruction, '' AS input, 'yo' AS output",
                                     "array(named_struct('from', 'human', 'value', 'hi'), named_struct('from', 'gpt', 'value', 'yo')) AS conversations"])
def test_layouts_give_the_same_turns(spark, columns):
    row = chat.format_chats(spark.sql(f"SELECT 1 AS id, {columns}"), "id").first()
    assert row["formatted"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n"
    span = row["loss_spans"][0]
    assert row["formatted"][span["start"] : span["start"] + span["length"]] == "yo"


def test_rows_of_several_layouts_in_one_table(spark):
    # Made-up records, as read with one merged schema.
    lines = ['{"id": 1, "messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]}', '{"id": 2, "prompt": "hi", "response": "yo"}',
             '{"id": 3, "messages": [], "instruction": "hi", "output": "yo"}', '{"id": 4, "instruction": "hi", "input": "you", "output": null}', '{"id": 5, "prompt": "hi"}', '{"id": 6}']
    schema = "id long, messages array<struct<role: string, content: string>>, prompt string, response string, instruction string, input string, output string"
    records = spark.createDataFrame([(line,) for line in lines], "line string").select(F.from_json("line", schema).alias("r")).select("r.*")
    turns = chat.read_turns(F.col("formatted")).alias("turns")
    got = {r["id"]: [t["text"] for t in r["turns"]] for r in chat.format_chats(records, "id").select("id", turns).collect()}
    assert {i: got[i] for i in range(1, 6)} == {1: ["hi", "yo"], 2: ["hi", "yo"], 3: ["hi", "yo"], 4: ["hi\n\nyou", ""], 5: ["hi", ""]}
    assert not any(got[6])


def test_turns_are_ordered_by_number_whatever_the_order_of_their_fields(spark):
    turns = "array(named_struct('role', 'user', 'text', 'hi', 'turn', 1), named_struct('role', 'assistant', 'text', 'yo', 'turn', 2), named_struct('role', 'system', 'text', 'x', 'turn', 0))"
    row = chat.format_chats(spark.sql(f"SELECT 1 AS id, {turns} AS turns"), "id").select(chat.read_turns(F.col("formatted")).alias("back")).first()
    assert [t["text"] for t in row["back"]] == ["x", "hi", "yo"]


def test_digests_equal_plain_python(spark):
    # Made-up conversations with null roles, texts and turn numbers.
    rows = [(i % 7, None if i % 11 == 0 else 50 - i, ("user", "assistant", None)[i % 3], None if i % 5 == 0 else f"<|im_end|> {i} </s>") for i in range(50)]
    got = {r["conv_id"]: r for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in range(7):
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: [(v is not None, v or 0 if i == 0 else v or "") for i, v in enumerate(r[1:])])
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        row = got[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(learned))
        assert (row["turns_sha256"], row["loss_sha256"]) == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (said, learned))


def test_unknown_layout(spark):
    with pytest.raises(ValueError, match="no chat layout"):
        chat.format_chats(spark.sql("SELECT 1 AS id, 2 AS other"), "id")


def test_texts_under_spans_equal_slices(spark):
    text = "aé😀\n" * 3000
    spans = [(0, 0), (0, 5), (1020, 9), (1024, 1024), (4095, 5000), (11_999, 1), (12_000, 0)]
    row = spark.createDataFrame([(text, spans), ("", [(0, 0)])], "text string, spans array<struct<start: int, length: int>>")
    got = [r[0] for r in row.select(chat.texts_under(F.col("spans"), F.col("text"))).collect()]
    assert got == [[text[a : a + n] for a, n in spans], [""]]


def test_leaves_stay_small_when_the_table_outgrows_the_sample(monkeypatch):
    monkeypatch.setattr(forest, "LEAF", 100)
    rows = np.random.default_rng(3).standard_normal((40_000, 32))
    largest = []
    for number in (4000, 40_000):
        tree = forest.Tree(rows[:400], number / 400, np.random.default_rng(1), 0)
        leaves = tree.route(rows[:number])
        assert len(set(leaf for leaf, _ in leaves)) == len(leaves)
        assert set(np.concatenate([places for _, places in leaves])) == set(range(number))
        largest.append(max(len(places) for _, places in leaves))
    assert max(largest) < 500


def test_small_samples_still_find_the_links(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF", 50)
    monkeypatch.setattr(forest, "SAMPLE", 100)
    rng = np.random.default_rng(5)
    first = rng.standard_normal((1500, 24))
    rows = np.concatenate((first, first + 0.1 * rng.standard_normal(first.shape)))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in forest.near_vectors(table).collect()}
    links = near.sum(1) - 1
    assert all(found[i] <= n for i, n in enumerate(links)) and sum(found.values()) >= 0.9 * links.sum()
