"""Language-model scoring with a weighted backoff automaton.

A word model is learned from the corpus: n-gram counts, smoothed towards the
next shorter context. The contexts are the states of an automaton. A state has
an arc for every word seen after it; any other word takes the failure arc to
the next shorter context and pays its weight. Scoring runs through a text once
from left to right, carries the state and adds up the log-probabilities.

The counts are far too many for one machine. Every bucket of documents asks the
corpus for the n-grams that occur in it and builds the part of the automaton
that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.llm.buckets import ask_corpus, bucketed
from redress.llm.words import gram_hashes, hash_words

ORDER = 3
PRIOR = 100.0
#: A token takes several times the memory of its text here.
BUCKET_BYTES = 10 << 20
_END = np.uint64(0x51ED270B7F3A9C45)
SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts (an end mark before the first text and after each), and where each text starts."""
    words, counts = hash_words(texts)
    ends = np.cumsum(counts + 1)
    tokens = np.full(len(words) + len(texts) + 1, _END)
    is_word = np.ones(len(tokens), bool)
    is_word[np.concatenate(([0], ends))] = False
    tokens[is_word] = words
    return tokens, np.concatenate(([1], ends + 1))


def _grams(tokens: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-grams that end at each token, and the tokens that have one within their text.

    The end mark before a text serves as its first context.
    """
    lengths = np.diff(starts)
    inside = np.arange(1, len(tokens)) - np.repeat(starts[:-1], lengths) + 2
    at = np.flatnonzero(inside >= n) + 1
    return gram_hashes(tokens, n)[at - n + 1], at


def _traverse(starts: np.ndarray, arcs: list[np.ndarray], failures: list[np.ndarray]) -> np.ndarray:
    """Run the automaton over all texts side by side, one token of each at a time.

    ``arcs[k][i]`` is the weight of the arc that token ``i`` takes from a context
    of ``k`` words, NaN where there is none; ``failures[k][i]`` what it costs to
    leave that context for the next shorter one.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    first, left = starts[:-1][order], lengths[order]
    score, state = np.zeros(len(order)), np.full(len(order), min(1, len(arcs) - 1))
    active = len(order)
    for step in range(int(lengths.max(initial=0))):
        active = int(np.searchsorted(-left[:active], -step, side="left"))
        at, now = first[:active] + step, state[:active]
        for k in range(len(arcs) - 1, 0, -1):
            stuck = (now == k) & np.isnan(arcs[k][at])
            score[:active] += np.where(stuck, failures[k][at], 0.0)
            now[stuck] = k - 1
        for k, weights in enumerate(arcs):
            score[:active] += np.where(now == k, weights[at], 0.0)
        np.minimum(now + 1, len(arcs) - 1, out=now)
    out = np.zeros(len(order))
    out[order] = score
    return out


def score_documents(docs: DataFrame, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) with a model learned from six sevenths of them.

    Documents whose checksum leaves 2 when divided by 7 are held out. Tokens
    are words (A-Z in lower case) and one end mark a text. One row per input
    row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10, words alone with one
    added to every count) and ``score`` (log10 under the automaton). All words
    never seen in training are one event. Null and empty texts are an end mark
    alone; repeated rows count each; a null id is learned from; other columns
    are not read; an empty table gives no rows.

    A word's probability after a context is its count there plus ``prior``
    times its probability after the shorter context, over the context's count
    plus ``prior``; words alone give up a discount to those never seen.
    """
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    texts, number, _ = bucketed(docs, out.alias("held_out"), most=BUCKET_BYTES)

    def ask(batch: pa.Table) -> Iterator[tuple]:
        tokens, starts = _tokens(batch["text"].to_pylist())
        learned = np.concatenate(([False], np.repeat(~batch["held_out"].to_numpy(), np.diff(starts))))
        for n in range(1, order + 1):
            grams, at = _grams(tokens, starts, n)
            keys, places = np.unique(grams, return_inverse=True)
            yield n, keys, np.bincount(places, learned[at], len(keys)).astype("<u4")

    def add_up(_n: int, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.minimum(np.bincount(places, counts), 2**32 - 1).astype("<u4")[places]

    def tokens_and_kinds(places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sums = np.bincount(places, counts)
        return np.array([sums.sum(), (sums > 0).sum(), (sums == 1).sum(), (sums == 2).sum()])

    def finish(batch: pa.Table, answers: dict[int, np.ndarray], sums: np.ndarray) -> list[tuple]:
        tokens, starts = _tokens(batch["text"].to_pylist())
        counts = []
        for n in range(1, order + 1):
            grams, at = _grams(tokens, starts, n)
            here = np.zeros(len(tokens), np.uint32)
            here[at] = answers[n][np.searchsorted(np.unique(grams), grams)]
            counts.append(here)
        del grams, at, tokens
        total, kinds, once, twice = sums
        known = counts[0] > 0
        base = np.log10((counts[0] + 1.0) / (total + kinds + 1))
        discount = (once + 1) / (once + 2 * twice + 2)
        chance = np.where(known, counts[0] - discount, discount * kinds) / total if total else np.ones(len(known))
        arcs, failures = [np.log10(chance)], [np.zeros(0)]
        for n in range(1, order):
            # How often the context occurred: the n-gram that ends one token earlier. A text's first context is an end mark.
            context = np.concatenate(([0.0], counts[n - 1][:-1]))
            if n == 1:
                context[starts[:-1]] = counts[0][-1]
            seen = counts[n] > 0
            chance = (counts[n] + prior * chance) / (context + prior)
            arcs.append(np.where(seen, np.log10(chance), np.nan))
            failures.append(np.log10(prior / (context + prior)))
        scores = _traverse(starts, arcs, failures)
        seen, base = (np.add.reduceat(x, starts[:-1]) for x in (known.astype(np.int64), base))
        return list(zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), np.diff(starts).tolist(), seen.tolist(),
                        [int(total)] * batch.num_rows, base.tolist(), scores.tolist()))

    return ask_corpus(texts, number, ask, add_up, ("<u4", "<u4"), finish, SCORES, short=range(2, order + 1), totals=(1, 4, tokens_and_kinds))


def score_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them."""
    return score_documents(spark.read.parquet(f"{tables}/documents.parquet"))
