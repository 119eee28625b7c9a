"""Ask the whole corpus about the keys that a bucket of documents holds.

Documents are dealt into buckets by a hash of their id. Every bucket sends each
distinct key once, however many of its documents have it, to the fragment of
the key space that the key falls in. The fragment adds up what all buckets sent
and answers each of them. So a very frequent key costs a task one entry a
bucket, and no task ever holds more than a bucket or a fragment.

Keys are 64-bit hashes. Answers come back in the order of the question, without
the keys. Where a rare mix-up of two keys does no harm, only 32 bits of each
key travel. In a large corpus questions and answers pass through tasks
in between, so that no bucket writes to every fragment.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

BUCKET_BYTES = 16 << 20
#: Parts of the key space that one task writes to at most. Larger corpora take more hops instead of more messages.
FAN_OUT = 1024
QUESTION = pa.schema([("to", pa.int64()), ("sender", pa.int64()), ("kind", pa.int32()), ("keys", pa.binary()), ("facts", pa.binary())])
ANSWER = pa.schema([("to", pa.int64()), ("sender", pa.int64()), ("kind", pa.int32()), ("facts", pa.binary())])
_HALF = np.uint64(32)
_TOTALS = -1


def bucketed(docs: DataFrame, *more: Column, most: int = BUCKET_BYTES) -> tuple[DataFrame, int, int]:
    """``doc_id``, ``text`` as bytes, ``bucket`` and ``more`` of every row, the number of buckets and the bytes of text.

    The number grows with the text, so that a bucket stays near
    ``most`` bytes; it is never below the session's shuffle partitions.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // most))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(number)).cast("long")
    return docs.select(F.col("doc_id").alias("doc_id"), F.col("text").cast("binary").alias("text"), bucket.alias("bucket"), *more), number, size


def table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    """An Arrow table of ``rows``, which may be none."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


class Route:
    """The way of questions from ``number`` buckets to as many fragments of the key space.

    At every hop a task writes to ``fan`` parts of the range of keys it holds.
    Each part gathers what ``fan`` tasks sent, so a task in between holds about
    as many keys as a bucket, and messages grow in proportion to the buckets.
    """

    def __init__(self, number: int, fan_out: int = FAN_OUT) -> None:
        self.number, self.hops, self.fan = number, 1, 1
        while fan_out**self.hops < number:
            self.hops += 1
        while self.fan**self.hops < number:
            self.fan += 1

    def _crowds(self, hop: int) -> int:
        return -(-self.number // self.fan**hop)

    def send(self, hop: int, sender: int, kind: int, keys: np.ndarray, facts: np.ndarray, width: str) -> list[tuple]:
        """Messages of the given hop (from 1) about ``keys``, which are sorted; ``facts`` has one entry for each."""
        parts, crowds = self.fan**hop, self._crowds(hop)
        first, crowd = divmod(sender, self._crowds(hop - 1))
        first, crowd = first * self.fan, crowd // self.fan
        bounds = np.array([-(-(p << 32) // parts) for p in range(first, first + self.fan + 1)], np.uint64)
        ends = np.searchsorted(keys >> _HALF, bounds)
        rows = []
        for p, (a, b) in enumerate(zip(ends, ends[1:])):
            if b > a:
                own = keys[a:b]
                if width == "<u4":  # the first 32 bits that tell keys of this part from each other
                    own = ((own - (bounds[p] << _HALF)) >> np.uint64(33 - parts.bit_length())).astype(width)
                steps = np.diff(own, prepend=own.dtype.type(0))
                rows.append(((first + p) * crowds + crowd, sender, kind, _packed(steps), _packed(facts[a:b])))
        return rows


def _by_kind(messages: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """The messages of each kind, ordered by sender."""
    for kind in sorted(pc.unique(messages["kind"]).to_pylist()):
        yield kind, messages.filter(pc.equal(messages["kind"], kind)).sort_by("sender")


def _packed(numbers: np.ndarray) -> bytes:
    """The first byte of every number, then the second of each, and so on: mostly small numbers shrink well this way."""
    return np.ascontiguousarray(numbers).view("u1").reshape(len(numbers), -1).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """The numbers behind all ``_packed`` values of ``column``."""
    size = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(np.frombuffer(x, "u1").reshape(size, -1).T.tobytes() for x in column.to_pylist()), kind)


def _keys(value: bytes, width: str) -> np.ndarray:
    """The keys of one message, which travel as steps from each to the next."""
    steps = np.frombuffer(np.frombuffer(value, "u1").reshape(np.dtype(width).itemsize, -1).T.tobytes(), width)
    return np.cumsum(steps, dtype=steps.dtype)


def _gathered(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys that messages of one kind ask about, the order that sorts them, and how many each message has."""
    keys = np.concatenate([_keys(k, "<u8") for k in messages["keys"].to_pylist()])
    return keys, np.argsort(keys, kind="stable"), pc.binary_length(messages["keys"]).to_numpy() // 8


def ask_corpus(
    texts: DataFrame,
    number: int,
    ask: Callable[[pa.Table], Iterable[tuple[int, np.ndarray, np.ndarray]]],
    add_up: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    types: tuple[str, str],
    finish: Callable[[pa.Table, dict[int, np.ndarray], np.ndarray], list[tuple]],
    schema: pa.Schema,
    short: Container[int] = (),
    totals: tuple[int, int, Callable[[np.ndarray, np.ndarray], np.ndarray]] | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Run ``ask`` in every bucket, ``add_up`` in every fragment and ``finish`` in every bucket again.

    ``ask(texts)`` gives kinds of questions, each with its distinct, sorted keys
    and a fact for each key. ``add_up(kind, places, facts)`` gets, for all
    questions of a kind in a fragment, the place of each key among the distinct
    ones and its fact; it returns an answer to each question. ``types`` are those
    of facts and answers.
    ``finish(texts, answers, sums)`` gets the answers by kind, in the order of
    the bucket's own keys, and returns rows of ``schema``.

    Keys of the kinds in ``short`` are cut to 32 bits on the last hop.
    ``totals`` may name a kind, how many numbers to sum over all fragments, and
    a function of places and facts that gives them; ``finish`` gets the sums.
    """
    route = Route(number, fan_out)
    fact, reply = types

    def width(hop: int, kind: int) -> str:
        return "<u4" if hop == route.hops and kind in short else "<u8"

    def question(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        rows = []
        for kind, keys, facts in ask(batch):
            rows += route.send(1, key[0].as_py(), kind, keys, facts, width(1, kind))
        return table(rows, QUESTION)

    def forward(hop: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
        def send_on(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
            rows = []
            for kind, part in _by_kind(batch):
                keys, order, _ = _gathered(part)
                rows += route.send(hop, key[0].as_py(), kind, keys[order], _unpacked(part["facts"], fact)[order], width(hop, kind))
            return table(rows, QUESTION)
        return send_on

    def back(key: tuple[pa.Scalar, ...], batch: pa.Table, replies: pa.Table) -> pa.Table:
        rows, answers = [], dict(_by_kind(replies))
        for kind, part in _by_kind(batch):
            keys, order, counts = _gathered(part)
            found = _unpacked(answers[kind]["facts"], reply)
            own = np.empty_like(found)
            own[order] = found
            ends = np.cumsum(counts)
            rows += [(to, key[0].as_py(), kind, _packed(own[b - n : b])) for to, n, b in zip(part["sender"].to_pylist(), counts, ends)]
        return table(rows, ANSWER)

    def places(kind: int, part: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        asked = [_keys(k, width(route.hops, kind)) for k in part["keys"].to_pylist()]
        return asked, np.unique(np.concatenate(asked), return_inverse=True)[1], _unpacked(part["facts"], fact)

    def answer(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        rows = []
        for kind, part in _by_kind(batch):
            asked, place, facts = places(kind, part)
            found, at = add_up(kind, place, facts), 0
            for sender, keys in zip(part["sender"].to_pylist(), asked):
                rows.append((sender, key[0].as_py(), kind, _packed(found[at : at + len(keys)])))
                at += len(keys)
        return table(rows, ANSWER)

    def tally(batch: pa.Table) -> pa.Table:
        part = batch.filter(pc.equal(batch["kind"], totals[0]))
        sums = totals[2](*places(totals[0], part)[1:]) if part.num_rows else np.zeros(totals[1])
        return pa.table({f"t{i}": [float(x)] for i, x in enumerate(sums)})

    def closing(batch: pa.Table, replies: pa.Table) -> pa.Table:
        if not batch.num_rows:
            return table([], schema)
        answers: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(0, reply))
        for kind, part in _by_kind(replies):
            answers[kind] = _unpacked(part["facts"], "<f8" if kind == _TOTALS else reply)
        return table(finish(batch, answers, answers[_TOTALS]), schema)

    asked = [texts.groupBy("bucket").applyInArrow(question, from_arrow_schema(QUESTION))]
    for hop in range(2, route.hops + 1):
        asked.append(asked[-1].groupBy("to").applyInArrow(forward(hop), from_arrow_schema(QUESTION)))
    answered = asked[-1].groupBy("to").applyInArrow(answer, from_arrow_schema(ANSWER))
    for sent in reversed(asked[:-1]):
        answered = sent.groupBy("to").cogroup(answered.groupBy("to")).applyInArrow(back, from_arrow_schema(ANSWER))
    if totals:
        names = [f"t{i}" for i in range(totals[1])]
        sums = asked[-1].groupBy("to").applyInArrow(tally, ", ".join(f"{n} double" for n in names)).agg(*[F.sum(n).alias(n) for n in names])
        answered = answered.union(sums.mapInArrow(_for_all(number), from_arrow_schema(ANSWER)))
    return texts.groupBy("bucket").cogroup(answered.groupBy("to")).applyInArrow(closing, from_arrow_schema(schema))


def _for_all(number: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One message to each bucket with the single row of sums."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sums = _packed(np.array([x or 0.0 for x in row.values()], "<f8"))
                for first in range(0, number, 10_000):
                    yield from table([(b, 0, _TOTALS, sums) for b in range(first, min(first + 10_000, number))], ANSWER).to_batches()

    return spread
