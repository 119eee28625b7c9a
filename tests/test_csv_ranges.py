"""Large CSV files read in ranges against one sequential parse. File contents are made up for the tests."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest

from redress.sources.csv_ranges import BETWEEN, INSIDE, OUTSIDE, first_record, leave, read_csv_files
from redress.sources.files import read_complaints_csv

FIELDS = ['plain', '', '"a, b"', '"he said ""no"""', '"two\nlines"', '"CR LF\r\nkept"', '""', '""""', '"""x\n"""', '5" pipe', 'a "quoted" word', '"closed" late', 'Ü€😀', '"\r"', ' "spaced"', '"",']


def made_up_file(seed: int, records: int) -> str:
    rng = random.Random(seed)
    end = rng.choice(["\n", "\r\n", "\r"])
    lines = [",".join(rng.choices(FIELDS, k=rng.choice([3, 3, 3, 1, 4]))) for _ in range(records)]
    return end.join(["a,B ,c", *lines]) + rng.choice(["", end, end + end])


def sequential(text: str) -> list[tuple]:
    records = [r for r in csv.reader(io.StringIO(text.removeprefix("﻿"), newline="")) if r][1:]
    return [tuple(r[i] if i < len(r) else None for i in range(2)) for r in records]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 50])
def test_ranges_chain_like_one_scan(size):
    """Every byte range, entered as the one before it is left, finds the records that a single scan finds."""
    for seed in range(40):
        data = made_up_file(seed, 12).encode()
        state, before, starts = OUTSIDE, ord("\n"), set()
        for at in range(0, len(data), size):
            rest = data[at:]
            found = first_record(rest, state, before, True)
            if found < size and at + found < len(data):
                starts.add(at + found)
            part = rest[:size]
            state = leave(part, state, before, rest[size] if len(rest) > size else None)
            before = part[-1]
            assert state in (OUTSIDE, INSIDE, BETWEEN)
        whole = [r for r in csv.reader(io.StringIO(data.decode(), newline="")) if r]
        bounds = sorted(starts | {len(data)})
        pieces = [r for a, b in zip(bounds, bounds[1:]) for r in csv.reader(io.StringIO(data[a:b].decode("utf-8"), newline="")) if r]
        assert pieces == whole


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    text = "﻿\"A\"" + made_up_file(3, 4000)[1:]
    (tmp_path / "large.csv").write_bytes(text.encode())
    rows = read_csv_files(spark, str(tmp_path), ["a", "b"], range_bytes=1500)
    assert rows.rdd.getNumPartitions() > 20
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(sequential(text), key=str)


def test_a_record_longer_than_many_ranges(spark, tmp_path):
    long = "x\r\n" * 3000
    (tmp_path / "a.csv").write_bytes(f'a,b\n1,"{long}"\n2,y\n'.encode())
    rows = read_csv_files(spark, str(tmp_path), ["b", "a", "missing"], range_bytes=100)
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[1]) == [(long, "1", None), ("y", "2", None)]


def test_many_files_compressed_empty_and_crlf(spark, tmp_path):
    texts = [made_up_file(seed, 50) for seed in range(6)]
    for i, text in enumerate(texts[:5]):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    (tmp_path / "5.csv.gz").write_bytes(gzip.compress(texts[5].encode()))
    (tmp_path / "empty.csv").write_bytes(b"")
    (tmp_path / "header.csv").write_bytes(b"a,b\r\n")
    want = [row for text in texts for row in sequential(text)]
    for size in (200, 1 << 20):
        assert sorted(map(tuple, read_csv_files(spark, str(tmp_path), ["a", "b"], range_bytes=size).collect()), key=str) == sorted(want, key=str)


def test_crlf_inside_a_narrative_stays(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'complaint_id,narrative\r\n1,"first\r\nsecond\rthird\n"\r\n')
    row = read_complaints_csv(spark, str(tmp_path)).first()
    assert (row["complaint_id"], row["narrative"]) == (1, "first\r\nsecond\rthird\n")


def test_a_folder_without_files(spark, tmp_path):
    assert read_complaints_csv(spark, str(tmp_path)).collect() == []
