"""Exact duplicates and periodic runs against plain Python versions."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.exact_duplicates import exact_duplicates
from tessera.llm.periodic_runs import periodic_runs, run_report

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def test_exact_duplicates_equal_brute_force(spark):
    # Made-up texts: copies that differ in capitals, texts alike in length or beginning, and a large group of copies.
    start = "the same beginning " * 20
    texts = [None, "", " ", "É", "é", "Abc", "aBC", "abd", start + "x", start + "y", start.upper() + "X", "b" * 100_000, "B" * 100_000]
    rows = [(i, text, i, "x", "y") for i, text in enumerate(texts + ["copy"] * 3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, size int, bits string, digest string").repartition(5)
    groups: dict[str, list[int]] = {}
    for number, text, *_ in rows:
        groups.setdefault((text or "").translate(str.maketrans(CAPITALS, CAPITALS.lower())), []).append(number)
    expected = [(i, i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids]
    got = exact_duplicates(frame, keep=("size",))
    assert got.columns == ["doc_id", "size", "keep_id", "group_size", "kept"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert exact_duplicates(frame.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    rows = [(None, "a"), (None, "A"), (3, "b"), (3, "b"), (2, "B"), (None, "c"), (1, "C")]
    kept = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i}, keep_id={i}, group_size={n}, kept=True)" for i, n in [(None, 2), (3, 3), (1, 2)])


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if len(run) >= max(6, 4 * period) and not any(run[shorter:] == run[:-shorter] for shorter in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(spark):
    # Made-up texts of few words, with repeated stretches side by side.
    draw = random.Random(1)
    texts = [None, "", " \n", "x", "a " * 5, "a " * 6, "  " * 7]
    for _ in range(300):
        words = []
        for _ in range(draw.randrange(8)):
            stretch = [draw.choice("abcdefgh"[:draw.choice([1, 2, 3, 8])]) for _ in range(draw.randrange(1, 12))]
            words += (stretch * draw.randrange(1, 9))[:draw.randrange(1, 60)]
        texts.append("\t".join(words))
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs(rows, keep=("doc_id", F.col("runs").alias("own runs")))
    got, reports = {row.doc_id: row for row in found.collect()}, {row.doc_id: row for row in run_report(found).collect()}
    for number, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = plain_runs(words)
        dropped = {place for start, length, period in runs for place in range(start + period, start + length)}
        left = " ".join(word for place, word in enumerate(words) if place not in dropped)
        assert (got[number].n_words, list(map(tuple, got[number].runs)), got[number].collapsed) == (len(words), runs, left)
        start, length, period = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=(None,) * 3)
        lines = "".join("%d,%d,%d\n" % run for run in runs)
        assert tuple(reports[number])[3:] == (len(runs), start, length, period, length and 1000 * length // period,
                                              hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest())
    assert periodic_runs(rows.limit(0)).count() == 0


def test_runs_of_long_texts(spark):
    texts = [(1, "w " * 500_000), (2, " ".join(str(i % 1000) for i in range(300_000))), (3, " ".join(map(str, range(300_000))))]
    got = {row.doc_id: row for row in periodic_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [list(map(tuple, got[i].runs)) for i in (1, 2, 3)] == [[(0, 500_000, 1)], [(0, 300_000, 1000)], []]
    assert got[1].collapsed == "w" and got[3].collapsed == texts[2][1]
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame(texts, "doc_id long, text string"), least_periods=2)
