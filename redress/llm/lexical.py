"""Ranked lexical search: the best documents of a corpus for each of many queries, by integer BM25 scores.

One pass over the texts counts the terms that any query holds. The counts are
stored and dealt out again by the documents' length normaliser, so that a task
holds few strata of equal normaliser. Within a stratum a score depends on the
term and on how often it occurs alone: impacts are computed once for each
such frequency, and the highest of each term bound what any document there can
reach. Every query visits the strata from the highest bound down, and leaves the
rest once none can reach its best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from redress.session import work_dir

TOP = 10
#: Queries are searched for in blocks of about so much text; every block reads the corpus once.
BLOCK_BYTES = 16 << 20
SLAB_BYTES = 1 << 20
#: ASCII letters in lower case, digits and all bytes of other characters belong to terms, the rest parts them.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
COUNTS = "doc_id long, n long, terms binary, times binary"


def _terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, a slab at a time."""
    plain, at = (text or b"").translate(TERM_BYTES), 0
    while at < len(plain):
        end = plain.find(b" ", at + SLAB_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


def _count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Length of every document with terms, and how often each of ``terms``, given by its number, stands in it."""
    known = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            ids, lengths, found, times = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts: Counter[bytes] = Counter()
                for slab in _terms(text.as_py()):
                    counts.update(slab)
                if counts:
                    here = counts.keys() & number.keys() if len(counts) > len(number) else [t for t in counts if t in number]
                    ids.append(doc_id)
                    lengths.append(counts.total())
                    found.append(np.array([number[t] for t in here], "<u4").tobytes())
                    times.append(np.array([counts[t] for t in here], "<u4").tobytes())
            columns = [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(found, pa.binary()), pa.array(times, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "times"])

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, COUNTS)


def _holders(counts: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(held, pa.int64()), "docs": pa.array(total[held], pa.int64())})

    found = counts.select("terms").mapInArrow(add_up, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    docs = np.zeros(size, np.int64)
    docs[found["term"].to_numpy()] = found["docs"].to_numpy()
    return docs


class _Stratified:
    """Documents of a batch by stratum, with the postings of each term in it in order of frequency."""

    def __init__(self, batch: pa.RecordBatch, size: int) -> None:
        self.ids = batch["doc_id"].to_numpy()
        self.size = size
        terms, times = batch["terms"].to_pylist(), batch["times"].to_pylist()
        doc = np.repeat(np.arange(len(terms)), [len(t) // 4 for t in terms])
        term = np.frombuffer(b"".join(terms), "<u4").astype(np.int64)
        often = np.frombuffer(b"".join(times), "<u4").astype(np.int64)
        normaliser, stratum = np.unique(batch["m"].to_numpy(), return_inverse=True)
        self.strata = len(normaliser)
        run = stratum[doc] * size + term
        order = np.lexsort((often, run))
        run, self.doc = run[order], doc[order]
        # One impact for each frequency that occurs in a stratum.
        cases, case = np.unique(np.stack((stratum[doc], often))[:, order], axis=1, return_inverse=True)
        self.impact = (1_000_000_000 * cases[1] // (1000 * cases[1] + 8 * normaliser[cases[0]]))[case.reshape(-1)]
        self.runs, self.first = np.unique(run, return_index=True)
        self.last = np.append(self.first[1:], len(run))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Merge the documents that these weighted terms find into ``best``, rows of negated score and id."""
        wanted = np.arange(self.strata)[:, None] * self.size + terms
        at = np.minimum(np.searchsorted(self.runs, wanted), len(self.runs) - 1)
        held = self.runs[at] == wanted
        bounds = np.where(held, weights * self.impact[self.last[at] - 1], 0).sum(1)
        order, done, step = np.argsort(-bounds, kind="stable"), 0, 1
        while done < len(order) and bounds[order[done]] > 0 and (len(best) < TOP or bounds[order[done]] >= -best[-1, 0]):
            visit = order[done : done + step]
            done, step = done + step, 2 * step
            here = held[visit]
            run, weight = at[visit][here], np.broadcast_to(weights, here.shape)[here]
            length = self.last[run] - self.first[run]
            # The places of all postings of these runs, one run after another.
            place = np.arange(length.sum()) + np.repeat(self.first[run] - np.cumsum(length) + length, length)
            # Sums stay far below 2**53, where doubles are exact.
            score = np.bincount(self.doc[place], np.repeat(weight, length) * self.impact[place]).astype(np.int64)
            found = np.flatnonzero(score > (0 if len(best) < TOP else -best[-1, 0] - 1))
            both = np.concatenate((best, np.stack((-score[found], self.ids[found]), 1)))
            best = both[np.lexsort((both[:, 1], both[:, 0]))[:TOP]]
        return best


def _search_block(docs: DataFrame, queries: list[tuple[object, list[bytes]]], key: str) -> DataFrame:
    """The best documents for ``queries``, each an id and its distinct terms, from one pass over the texts."""
    spark, item = docs.sparkSession, docs.sparkSession.createDataFrame([], f"item_id {key}").schema[0].dataType
    terms = sorted({term for _, own in queries for term in own})
    number = {term: i for i, term in enumerate(terms)}
    folder = work_dir(spark, "lexical")
    _count_terms(docs, terms).write.parquet(f"{folder}/counts")
    counts = spark.read.schema(COUNTS).parquet(f"{folder}/counts")
    corpus = counts.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holders = _holders(counts, len(terms))
    weight = np.array([math.floor(1000 * math.log((2 * corpus["docs"] + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    asked = [(item_id, np.array([number[t] for t in own], np.int64)) for item_id, own in queries]
    known = spark.sparkContext.broadcast((asked, weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = known.value
        best = [np.zeros((0, 2), np.int64)] * len(asked)
        for batch in batches:
            index = _Stratified(batch, len(weight))
            if len(index.runs):
                best = [index.search(own, weight[own], top) for (_, own), top in zip(asked, best)]
        ids = [item_id for (item_id, _), top in zip(asked, best) for _ in top]
        rows = np.concatenate([np.zeros((0, 2), np.int64), *best])
        yield pa.RecordBatch.from_arrays([pa.array(ids, to_arrow_type(item)), pa.array(rows[:, 1]), pa.array(-rows[:, 0])], names=["item_id", "doc_id", "score"])

    long_sum = F.expr(f"CAST(90 * n AS DECIMAL(38, 0)) * {corpus['docs']}L div {max(corpus['terms'], 1)}L")
    strata = counts.where(F.octet_length("terms") > 0).select("doc_id", "terms", "times", (F.lit(100 - 90) + long_sum).alias("m"))
    dealt = strata.repartitionByRange("m", "doc_id").sortWithinPartitions("m")
    return dealt.mapInArrow(search, f"item_id {key}, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ten highest-scoring documents (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII; only A-Z are lower-cased. The result has ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``; equal scores are ranked by ``doc_id``. Documents that
    share no term with an item are not returned for it. Null and empty texts
    have no terms; documents without an id take no part; rows that repeat a document
    are ranked each, rows that repeat an item are one item with the terms of
    all; other columns are not read; empty tables give no rows.
    """
    key = items.schema["item_id"].dataType.simpleString()
    texts = items.select("item_id", F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = docs.sparkSession.createDataFrame([], f"item_id {key}, doc_id long, score long")
    for block in range(blocks):
        queries: dict[object, set[bytes]] = {}
        for item_id, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            queries.setdefault(item_id, set()).update(term for slab in _terms(bytes(text or b"")) for term in slab)
        asked = [(item_id, sorted(own)) for item_id, own in queries.items() if own]
        if asked:
            found = found.union(_search_block(docs, asked, key))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= TOP).select("item_id", "rank", "doc_id", "score")


def search_benchmark_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    docs, items = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    return search_documents(docs, items)
