"""Company spellings against all pairs in plain Python. Names are made up for the test."""

from __future__ import annotations

import re
from collections import Counter

from redress.operators.companies import resolve_names

NAMES = ["Acme Bank Inc", "ACME BANK, INC.", " acme  bank inc ", "Acme Bonk Inc", "Acme Bonks Inc", "Acme Bonks Incc", "Bank",
         "Bonk", "Banks", "banks!", "Éclair Bank", "éclair bank", "Eclair Bank", "Eclair Ban", "clair Ban", "clair Bn", "lair Bn",
         "!!!", "", "abcdefgh", "abcdefg", "bacdefgh", "abcdefghi", None]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    cut = [b[:i] + b[i + 1 :] for i in range(len(b))]
    return a in cut if len(a) < len(b) else sum(x != y for x, y in zip(a, b)) == 1


def test_spellings_equal_all_pairs(spark):
    rows = [(n,) for i, n in enumerate(NAMES) for _ in range(i % 3 + 1)]
    counts = Counter(n for n, in rows if n is not None)
    plain = {n: re.sub(r"[\W_]+", " ", n.lower()).strip() for n in counts}
    group = {n: n for n in counts}
    for a in counts:
        for b in counts:
            p, q = plain[a], plain[b]
            if p == q or (min(len(p), len(q)) >= 8 and one_edit(p, q)):
                group = {k: group[a] if g == group[b] else g for k, g in group.items()}
    expected = set()
    for n in counts:
        same = [m for m in counts if group[m] == group[n]]
        best = min(same, key=lambda m: (-counts[m], m.encode()))
        expected.add((n, best, counts[n], sum(counts[m] for m in same)))
    found = resolve_names(spark.createDataFrame(rows, "company string")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
