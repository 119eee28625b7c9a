"""SentencePiece encoding and decoding of whole texts with a merge-type (BPE) model.

Every prefix of a text has one last piece in its encoding. The encoder keeps
that piece in a table: an automaton finds the pieces that end at a position, and
the one that may follow the last piece before it is entered. The ids are then
read off the table backwards. Two pieces may stand side by side if merging their
joint text gives the two again.

No piece of such a model goes on after a space, so a text is encoded word by
word, and the ids of frequent words are kept in every Python worker.
"""

from __future__ import annotations

import codecs
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
CACHED_WORDS = 600_000
CACHED_LENGTH = 64
_models: dict[str, PieceModel] = {}
_RUNS = re.compile(r"\w+|[^\w\n]+|\n+")

# As in the library, every byte that belongs to no character gives a character of its own.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class _Codes(dict):
    """Ids of each piece as bytes; a character that is no piece has those of its bytes."""

    def __init__(self, ids: dict[str, int], byte_ids: list[int]) -> None:
        super().__init__((piece, np.array(i, "<u4").tobytes()) for piece, i in ids.items())
        self.byte_ids = np.array(byte_ids, "<u4")

    def __missing__(self, character: str) -> bytes:
        return self.byte_ids[list(character.encode())].tobytes()


class PieceModel(dict):
    """Maps a word, with the spaces before it but one, to its ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        everything = range(model.get_piece_size())
        special = [i for i in everything if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)]
        self.ids = {model.id_to_piece(i): i for i in everything}
        for i in special:
            del self.ids[model.id_to_piece(i)]
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.begin, self.end = (np.array(i, "<u4").tobytes() for i in (model.bos_id(), model.eos_id()))
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.codes = _Codes(self.ids, byte_ids)
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids) or model.encode("a ") != model.encode("a") + [self.ids[SPACE]]:
            raise ValueError("only models that keep all spaces, before the words, are supported")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Letters that no piece holds side by side are never merged.
        self.joined = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.together: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}
        #: What every id adds to a decoded text.
        self.surface = [piece.replace(SPACE, " ").encode() for piece in map(model.id_to_piece, everything)]
        for i in special:
            self.surface[i] = b" \xe2\x81\x87 " if model.is_unknown(i) else b""
        for b, i in enumerate(byte_ids):
            self.surface[i] = bytes([b])
        self.spaced = {i for piece, i in self.ids.items() if piece[0] == SPACE}
        self.silent = {i for i in everything if model.is_control(i)}

    def merged(self, text: str) -> list[str]:
        """The pieces that merging leaves of a short text: the best pair first, of equal ones the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.score[pair], i) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in self.score]
            if not pairs:
                break
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` in an encoded text."""
        if len(self.together) >= CACHED_WORDS:
            self.together.clear()
        good = left[-1] + right[0] not in self.joined or self.merged(left + right) == [left, right]
        self.together[left, right] = good
        return good

    def pieces(self, text: str) -> list[str]:
        """Pieces of ``text``, in which spaces are written as ``SPACE``; a character that the model lacks is a piece."""
        last, together, done = list(text), self.together, -1
        for end, piece in self.automaton.iter(text):
            if end > done:
                start = end - len(piece)
                if start >= 0:
                    good = together.get((last[start], piece))
                    if not (self.fits(last[start], piece) if good is None else good):
                        continue
                last[end], done = piece, end
        found, at = [], len(text) - 1
        while at >= 0:
            found.append(last[at])
            at -= len(last[at])
        return found[::-1]

    def _encode_part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            found = b"".join(map(self.codes.__getitem__, self.pieces(part)))
            if len(part) <= CACHED_LENGTH:
                if len(self.parts) >= CACHED_WORDS:
                    self.parts.clear()
                self.parts[part] = found
        return found

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            found = b"".join(map(self.codes.__getitem__, self.pieces(SPACE + word)))
        else:
            # Letters are encoded apart from the marks around them, which vary more.
            text = SPACE + word
            cuts = [at for run in _RUNS.finditer(text) if (at := run.start()) > 1 and text[at - 1 : at + 1] not in self.joined]
            if not cuts:
                found = self._encode_part(text)
            else:
                found = self[text[1 : cuts[0]]] + b"".join(self._encode_part(text[a:b]) for a, b in zip(cuts, [*cuts[1:], len(text)]))
            if "\n" in word:
                return found
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Begin id, ids of the whole text and end id; a null text is empty."""
        words = text.replace(SPACE, " ").split(" ") if text else []
        if "" in words:
            words = _with_spaces(words)
        return b"".join([self.begin, *map(self.__getitem__, words), self.end])

    def decode(self, ids: bytes | None) -> str:
        """The text of encoded ids, without the space put before it."""
        numbers = np.frombuffer(ids or b"", "<u4").tolist()
        text = b"".join(map(self.surface.__getitem__, numbers)).decode("utf-8", "each_byte")
        first = next((i for i in numbers if i not in self.silent), None)
        return text[1:] if first in self.spaced else text


def _with_spaces(words: list[str]) -> list[str]:
    """Words split at single spaces, each with the further spaces before it; the last may be spaces alone."""
    found, more = [], 0
    for word in words:
        if word:
            found.append(SPACE * more + word)
            more = 0
        else:
            more += 1
    return [*found, SPACE * (more - 1)] if more else found


def piece_model(path: str) -> PieceModel:
    """This process's model for the file at ``path``."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_pieces(text: Column, path: str) -> Column:
    """Ids of a text column with begin and end ids, as little-endian unsigned 32-bit numbers in one binary value.

    The ids are those of the SentencePiece library. ``path`` names the model
    file, which every executor must see.
    """

    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        model = piece_model(path)
        return pa.array([model.encode(t.as_py()) for t in texts], pa.binary())

    return encode(text)


def decode_pieces(ids: Column, path: str) -> Column:
    """The text of ids written by ``encode_pieces``; null ids give an empty text."""

    @F.arrow_udf(StringType())
    def decode(column: pa.Array) -> pa.Array:
        model = piece_model(path)
        return pa.array([model.decode(i.as_py()) for i in column], pa.string())

    return decode(ids)


def piece_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text of ``docs`` (``doc_id``, ``text``) and digest both results.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256``. Null and empty texts have the begin and end ids alone;
    repeated rows are encoded each; other columns are not read; an empty table
    gives no rows.
    """
    encoded = docs.select("doc_id", encode_pieces(F.col("text"), path).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode_pieces(F.col("ids"), path).alias("decoded"))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's encoded and decoded text; the model file lies in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return piece_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
