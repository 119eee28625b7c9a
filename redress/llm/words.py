"""Fast word and n-gram hashing over batches of texts.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D).
Texts arrive as UTF-8 bytes, so nothing is decoded; only A-Z are lower-cased
where asked. Hashes have 64 bits and depend on the text alone, never on the
process, so every task of a job agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.int64).astype(_U)
SLAB_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 2 * SLAB_BYTES), base, _U)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Combine two hash arrays, order mattering."""
    h = (a * _U(0xD6E8FEB86659FD93)) ^ b
    h *= _U(0xFF51AFD7ED558CCD)
    h ^= h >> _U(32)
    return h


def _hash_slab(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of ``data``."""
    edge = np.flatnonzero(np.diff(np.concatenate(([True], WHITE[data], [True])).view(np.int8)))
    start, end = edge[::2], edge[1::2]
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE[data] * _power_table(_BASE, len(data))[: len(data)], out=total[1:])
    word = (total[end] - total[start]) * _power_table(_INVERSE, len(data) + 1)[start]
    return mix(word, (end - start).astype(_U)), start


def hash_words(texts: list[bytes | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts`` back to back, and the number of words of each text.

    Works through slabs of about a megabyte, cut at white space, so a very
    long text costs eight bytes a word and no more.
    """
    hashes, counts = [np.zeros(0, _U)], np.zeros(len(texts), np.int64)
    group: list[bytes] = []
    first, size = 0, 0

    def flush(upto: int) -> None:
        nonlocal group, first, size
        if group:
            data = np.frombuffer(b" ".join(group), np.uint8)
            h, start = _hash_slab(LOWER[data] if lower else data)
            ends = np.cumsum([len(t) + 1 for t in group])
            counts[first:upto] += np.diff(np.searchsorted(start, ends), prepend=0)
            hashes.append(h)
        group, first, size = [], upto, 0

    for i, text in enumerate(texts):
        text = text or b""
        if len(text) > SLAB_BYTES:
            flush(i)
            for piece in _pieces(text):
                h, _ = _hash_slab(LOWER[piece] if lower else piece)
                hashes.append(h)
                counts[i] += len(h)
            first = i + 1
            continue
        group.append(text)
        size += len(text)
        if size > SLAB_BYTES:
            flush(i + 1)
    flush(len(texts))
    return np.concatenate(hashes), counts


def _pieces(text: bytes) -> Iterator[np.ndarray]:
    """``text`` in slabs that end at white space."""
    data, at = np.frombuffer(text, np.uint8), 0
    while at < len(data):
        end = min(at + SLAB_BYTES, len(data))
        while end < len(data):
            gap = np.flatnonzero(WHITE[data[end : end + SLAB_BYTES]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + SLAB_BYTES, len(data))
        yield data[at:end]
        at = end


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, for the positions that have so many after them.

    Built from runs of 1, 2, 4, ... words, so the cost grows with log(n).
    """
    if len(words) < n:
        return np.zeros(0, _U)
    run, size, out, have = words, 1, None, 0
    while True:
        if n & size:
            out, have = (run, size) if out is None else (
                mix(out[: len(words) - have - size + 1], run[have : have + len(words) - have - size + 1]), have + size)
        if have == n:
            return out[: len(words) - n + 1]
        run = mix(run[: len(run) - size], run[size:])
        size *= 2


def chunks(texts: list[bytes | None], max_bytes: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``max_bytes`` of text each, or one text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or b"") > max_bytes:
            yield first, i
            first, size = i, 0
        size += len(text or b"")
    if first < len(texts):
        yield first, len(texts)
