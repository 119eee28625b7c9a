"""Quality classifier: supervised subword embeddings, averaged per document.

Every word and every run of three bytes of a text has a learned vector, found
by hashing. A document is the mean of its vectors, and a softmax over two
classes reads its quality from it. Vectors and output layer are trained
together by stochastic gradient descent on a bounded sample of labelled
documents; scoring then runs over every whole text in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from redress.llm.words import SLAB_BYTES, chunks, hash_words

BITS = 15
TRAINING_DOCUMENTS = 6000
THRESHOLD = 0.3
_SALTS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


def features(text: bytes | None) -> tuple[np.ndarray, int]:
    """How often each hashed feature occurs in ``text`` (words, then three-byte runs), and how many there are."""
    size = 1 << BITS
    counts = np.zeros(2 * size, np.int64)
    if text:
        words, _ = hash_words([text], lower=False)
        counts[:size] = np.bincount((words >> np.uint64(64 - BITS)).astype(np.int64), minlength=size)
        for at in range(0, len(text), SLAB_BYTES):
            counts[size:] += np.bincount(_runs(np.frombuffer(text[at : at + SLAB_BYTES + 2], np.uint8)), minlength=size)
    return counts, int(counts.sum())


def _runs(data: np.ndarray) -> np.ndarray:
    """Buckets of all three-byte runs of ``data``."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    mixed = data[:-2] * _SALTS[0] ^ data[1:-1] * _SALTS[1] ^ data[2:] * _SALTS[2]
    mixed ^= mixed >> np.uint32(15)
    return ((mixed * _SALTS[0]) >> np.uint32(32 - BITS)).astype(np.int64)


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], dimensions: int = 8, epochs: int = 12, rate: float = 2.0, seed: int = 1) -> np.ndarray:
    """Train on ``(feature ids, their shares of the text, label)``; returns one weight per feature and, last, a bias.

    The score of a text is linear in its mean vector up to the softmax, so the
    learned vectors and output layer fold into one number per feature: its
    vector's part in the difference between the two classes.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (2 << BITS, dimensions)) / dimensions
    output, bias = np.zeros((2, dimensions)), np.zeros(2)
    total = max(epochs * len(samples), 1)
    for step in range(epochs):
        for i, at in enumerate(rng.permutation(len(samples))):
            pace = rate * (1 - (step * len(samples) + i) / total)
            ids, shares, label = samples[at]
            mean = shares @ vectors[ids]
            logits = output @ mean + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[label] -= 1
            vectors[ids] -= np.outer(shares, pace * 10 * (error @ output))
            output -= pace * np.outer(error, mean)
            bias -= pace * 0.05 * error
    return np.append(vectors @ (output[1] - output[0]), bias[1] - bias[0])


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Fit on at most ``limit`` labelled documents, drawn by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; null is left out). Texts are turned into feature
    counts where they lie; one task trains on those of the sample.
    """
    drawn = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    # At most `limit` ids and labels: small enough to send to every task.
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, label in zip(*batch.columns):
                counts, n = features(text.as_py())
                ids = np.flatnonzero(counts)
                out.append((doc_id.as_py(), ids.astype("<i4").tobytes(), (counts[ids] / max(n, 1)).astype("<f4").tobytes(), label.as_py()))
            columns = list(zip(*out)) or [()] * 4
            types = (pa.int64(), pa.binary(), pa.binary(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "ids", "shares", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (kept := list(batches)):
            return
        table = pa.Table.from_batches(kept).sort_by([("doc_id", "ascending"), ("label", "ascending"), ("ids", "ascending")])
        samples = [(np.frombuffer(i, "<i4"), np.frombuffer(s, "<f4"), label) for i, s, label in
                   zip(table["ids"].to_pylist(), table["shares"].to_pylist(), table["label"].to_pylist())]
        yield pa.RecordBatch.from_pydict({"weights": pa.array([train(samples).tobytes()], pa.binary())})

    counted = rows.mapInArrow(count, "doc_id long, ids binary, shares binary, label int")
    model = counted.repartition(1).mapInArrow(learn, "weights binary").first()
    return np.frombuffer(model["weights"]) if model else np.zeros((2 << BITS) + 1)


def quality_score(text: Column, model: np.ndarray) -> Column:
    """Probability of good quality for a text column, from the whole text; null and empty texts get the model's prior."""
    size = 1 << BITS
    of_words, of_runs, bias = model[:size].copy(), model[size:-1].copy(), float(model[-1])

    @F.arrow_udf(DoubleType())
    def score(column: pa.Array) -> pa.Array:
        texts, out = column.to_pylist(), []
        for first, last in chunks(texts):
            words, per_text = hash_words(texts[first:last], lower=False)
            sums = np.concatenate(([0.0], np.cumsum(of_words[(words >> np.uint64(64 - BITS)).astype(np.int64)])))
            ends = np.cumsum(per_text)
            for text, end, n in zip(texts[first:last], ends, per_text):
                total, text = float(sums[end] - sums[end - n]), text or b""
                for at in range(0, len(text), SLAB_BYTES):
                    total += float(of_runs[_runs(np.frombuffer(text[at : at + SLAB_BYTES + 2], np.uint8))].sum())
                out.append(total / max(int(n) + max(len(text) - 2, 0), 1) + bias)
        return pa.array(1 / (1 + np.exp(-np.clip(out, -500, 500))), pa.float64())

    return score(text.cast("binary"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    Only labels outside the held-out fifth are learned from, and only the text
    is read for a score. Without any labels every score is 0.5. Repeated rows
    are scored each; an empty table gives no rows.
    """
    model = fit_quality(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labels table."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    return score_quality(docs, labels)
