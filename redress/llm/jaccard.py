"""N-gram Jaccard join: groups of documents that share most of their word shingles.

The n-gram order is cut into fragments. Each fragment counts, apart from the
others, in how many documents its shingles occur, and the counts are added up
per document: one whose shingles are mostly its own can have no partner and is
done. The others are compared where they share one of their rarest shingles
(two sets that overlap enough must), in cells of bounded size, and only until
their groups are known.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.functions.graph import components
from redress.llm.buckets import ask_corpus, bucketed
from redress.llm.words import gram_hashes, hash_words, mix
from redress.session import cut_lineage

WORDS = 5
PERCENT = 75
CELL_SHINGLES = 1 << 20
FOUND = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()), ("home", pa.int64()),
                   ("rare", pa.list_(pa.int64())), ("shingles", pa.binary())])


def shingle_sets(texts: list[bytes | None], words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle, one without words none."""
    hashes, counts = hash_words(texts)
    grams = gram_hashes(hashes, words)
    out, at = [], 0
    for n in counts.tolist():
        if n >= words:
            own = np.sort(grams[at : at + n - words + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif n:
            short = np.array([n], np.uint64)
            for h in hashes[at : at + n]:
                short = mix(short, np.array([h], np.uint64))
            out.append(short)
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out


def _needed(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` must share with any set it links to."""
    return -(-n * percent // 100)


def shared_shingles(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document's set size and, where enough of its shingles occur elsewhere, those shingles, the rarest first."""
    texts, number, _ = bucketed(docs)

    def ask(batch: pa.Table) -> list[tuple]:
        keys, counts = np.unique(np.concatenate(shingle_sets(batch["text"].to_pylist(), words)), return_counts=True)
        return [(0, keys, np.minimum(counts, 255).astype("u1"))]

    def add_up(_kind: int, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        # A byte on a log scale tells rare from frequent; 0 is a single document.
        return np.minimum(8 * np.log2(np.bincount(places, counts)), 255).astype("u1")[places]

    def finish(batch: pa.Table, answers: dict[int, np.ndarray], _sums: np.ndarray) -> list[tuple]:
        sets = shingle_sets(batch["text"].to_pylist(), words)
        places = np.unique(np.concatenate(sets), return_inverse=True)[1]
        spread, at, rows = answers[0][places], 0, []
        for doc_id, own in zip(batch["doc_id"].to_pylist(), sets):
            n, often = len(own), spread[at : at + len(own)]
            at += n
            shared = np.flatnonzero(often)
            if not n or len(shared) < _needed(n, percent):
                rows.append((doc_id, n, None, None, None, None))
                continue
            order = shared[np.argsort(often[shared], kind="stable")]
            kept = own[order]
            # Sets that link share one of their first n - needed + 1 shingles; those that only this document has come first.
            rare = kept[: n - _needed(n, percent) + 1 - (n - len(kept))].view(np.int64)
            same = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
            rows.append((doc_id, n, same, own[:1].view(np.int64)[0], rare, kept.tobytes()))
        return rows

    return ask_corpus(texts, number, ask, add_up, ("u1", "u1"), finish, FOUND, short=(0,))


def _link(key: tuple[pa.Scalar, ...], cell: pa.Table, percent: int) -> pa.Table:
    """Links of one cell that are enough to connect its groups.

    A cell holds the documents of two blocks, or of one. Documents are taken in
    turn and compared with earlier ones that share a rare shingle and are not
    in the same group yet.
    """
    within = key[0].as_py() == key[1].as_py()
    ids, blocks = cell["doc_id"].to_numpy(), cell["block"].to_numpy()
    sizes, rare = cell["n_shingles"].to_numpy(), cell["n_rare"].to_pylist()
    held = [np.frombuffer(s, "<u8") for s in cell["shingles"].to_pylist()]
    lengths = np.array([len(s) for s in held])
    start = np.concatenate(([0], np.cumsum(lengths)))
    place = np.unique(np.concatenate(held), return_inverse=True)[1]
    keys = np.concatenate([place[a : a + r] for a, r in zip(start, rare)])
    owner = np.repeat(np.arange(len(held)), rare)
    order = np.argsort(keys, kind="stable")
    owner, first = owner[order], np.searchsorted(keys[order], np.arange(place.max() + 2))
    group, has, near = np.arange(len(held)), np.zeros(place.max() + 1, bool), np.zeros(len(held), bool)
    links = []
    for i in range(1, len(held)):
        own = place[start[i] : start[i + 1]]
        near[:] = False
        for k in own[: rare[i]]:
            near[owner[first[k] : first[k + 1]]] = True
        near[i:] = False
        other = np.flatnonzero(near)
        other = other[(group[other] != group[i]) & (within | (blocks[other] != blocks[i]))
                      & (100 * np.minimum(sizes[other], sizes[i]) >= percent * np.maximum(sizes[other], sizes[i]))]
        if not len(other):
            continue
        has[own] = True
        ends = np.cumsum(lengths[other])
        picked = np.arange(ends[-1]) + np.repeat(start[other] - ends + lengths[other], lengths[other])
        common = np.add.reduceat(has[place[picked]], ends - lengths[other], dtype=np.int64)
        has[own] = False
        linked = other[100 * common >= percent * (sizes[other] + sizes[i] - common)]
        for g, j in zip(*np.unique(group[linked], return_index=True)):
            links.append((ids[i], ids[linked[j]]))
            group[group == g] = group[i]
    u, v = zip(*links) if links else ((), ())
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group all ``docs`` (``doc_id``, ``text``) by the Jaccard similarity of their word shingles.

    Two documents link when their sets of distinct ``words``-word shingles
    (A-Z in lower case) share at least ``percent`` % of their union. One row
    per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id reachable over links. A text with fewer words is one shingle; null texts
    and texts without words have no shingles and no links. Rows that repeat an
    id count as one document with several texts. Other columns are not read;
    an empty table gives no rows.
    """
    found = cut_lineage(shared_shingles(docs, words, percent))
    partial = found.where("same is not null")
    first = partial.groupBy("same").agg(F.min("doc_id").alias("first"))
    known = partial.select("doc_id", "same", "home", "rare", F.expr("octet_length(shingles) div 8").alias("held")).join(first, "same")
    copies = known.where("doc_id != first").select(F.col("doc_id").alias("u"), F.col("first").alias("v"))

    # Blocks keep sets with the same smallest shingle together, as most near copies have, and split the large ones.
    distinct = known.where("doc_id = first")
    homes = distinct.groupBy("home").agg(F.ceil(F.sum("held") / CELL_SHINGLES).alias("parts"))
    blocks = math.ceil((partial.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0) / 8 / CELL_SHINGLES)
    block = F.pmod(F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), "parts")), F.lit(max(blocks, 1))).cast("int")
    keys = distinct.join(homes, "home").select("doc_id", block.alias("block"), F.explode("rare").alias("key"))
    lists = keys.groupBy("key").agg(F.collect_set("block").alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    meet = keys.join(lists, "key").select("doc_id", "block", F.explode(F.col("blocks")).alias("other")).distinct()
    meet = meet.select("doc_id", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    sets = partial.select("doc_id", "n_shingles", F.size("rare").alias("n_rare"), "shingles")
    near = meet.join(sets, "doc_id").groupBy("a", "b").applyInArrow(lambda key, cell: _link(key, cell, percent), "u long, v long")

    groups = components(copies.union(near))
    return found.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_copies_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near copies among all documents: five-word shingles, similarity of 0.75 or more."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
