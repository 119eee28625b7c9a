"""Ids and texts of the piece encoder against the SentencePiece library, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from redress.llm.sentencepieces import PieceModel, piece_digests

ODD = [None, "", " ", "   ", "a", " a", "a ", "a  b   c", "▁a▁ b", "a\tb\r\n\nc", "\x00", "</s> <s> <0x0A> <unk>", "日本語のテキスト한국어", "é é ﬁ 　x\xa0y",
       "😀👩‍👩‍👧", "x" * 5000, " " * 50 + "z", "1234567890 3.14e-10", "aaaa bbbb" * 400, "don't (stop), \"now\"; else=fi>>>"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_ids_and_texts_equal_the_library(path, library):
    model, rng = PieceModel(path), random.Random(5)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(3, library.get_piece_size())]
    texts = [t or "" for t in ODD] + ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(4000)]
    texts += ["".join(rng.choices("  aabehinrst_.▁\n\t\x00é日한😀12", k=40)) for _ in range(2000)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        found = model.encode(text)
        assert np.frombuffer(found, "<u4").tolist() == ids, text
        assert model.decode(found) == library.decode(ids), text


def test_bytes_that_are_no_character(path, library):
    ids = [library.piece_to_id(p) for p in ("▁a", "<0xE2>", "<0x82>", "b", "<0xFF>", "<0xC3>", "<0xA9>")]
    assert PieceModel(path).decode(np.array(ids, "<u4").tobytes()) == library.decode(ids) == "a��b�é"


def test_digests_of_a_table(spark, path, library):
    rows = spark.createDataFrame([(i // 2, t, 1, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids int, decoded string")
    got = sorted(map(tuple, piece_digests(rows, path).collect()))
    want = []
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((i // 2, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert got == sorted(want)
    assert piece_digests(rows.limit(0), path).collect() == []
