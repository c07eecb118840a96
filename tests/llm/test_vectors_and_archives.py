"""Vector search against brute force, and archives read back."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.hard_negatives import hard_negatives
from tessera.llm.pivot_search import search
from tessera.llm.warc_transactions import captured_pages, read_transactions, write_captures


def test_search_equals_brute_force(spark):
    draw = random.Random(3)
    vectors = {i: [draw.uniform(-1, 1) * (1 + i % 3) for _ in range(6)] for i in range(300)}
    vectors |= {i: [0.5] * 6 for i in range(300, 400)}  # many equal vectors, so many equal scores
    odd = [(500, None), (501, [None] * 6), (502, [float("nan")] * 6), (None, [1.0] * 6), (503, [float("inf")] * 6)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, v string")
    scaled = {i: [int(x * 64 // 1) for x in v] for i, v in vectors.items()}
    expected = []
    for query in (i for i in scaled if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[query], other)), i) for i, other in scaled.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    got = search(frame, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert search(frame.where("vec_id in (20, 21)"), F.col("vec_id") % 20 == 0).count() == 1
    assert search(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_search_with_large_components(spark):
    vectors = {0: [40000.0, 0.0], 1: [40000.0, 0.0], 2: [20000.0, 0.0], 3: [2e6, 1e6], 4: [-2e7, 1.0], 5: [2e7 + 0.25, 3.0]}
    scaled = {i: [int(x * 64 // 1) for x in v] for i, v in vectors.items()}
    got = search(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), F.col("vec_id") >= 0)
    expected = [(query, i, sum(a * b for a, b in zip(scaled[query], scaled[i]))) for query in scaled for i in scaled if i != query]
    assert sorted((row.query_id, row.vec_id, row.score) for row in got.collect()) == sorted(expected)
    with pytest.raises(ValueError):
        search(spark.createDataFrame([(0, [1e12])], "vec_id long, embedding array<double>"), F.col("vec_id") == 0)


def test_search_with_repeated_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (3, [1.0])]
    got = search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1, k=3)
    assert [tuple(row) for row in got.orderBy("rank").collect()] == [(1, 1, 2, 4096), (1, 2, 2, 4096), (1, 3, 3, 0)]


def test_hard_negatives_equal_brute_force(spark):
    # Made-up vectors: clusters whose rows have several labels, equal vectors, and rows that take no part.
    draw = random.Random(4)
    centers = [[draw.uniform(-1, 1) for _ in range(6)] for _ in range(12)]
    vectors = {i: ([x + draw.uniform(-.2, .2) for x in centers[i % 12]], i % 5) for i in range(3000)}
    vectors |= {i: (centers[0], i % 2) for i in range(3000, 3100)}
    vectors[3100] = ([0.1] * 6, 77)  # the only row of its label
    odd = [(4000, None, 1), (4100, [0.1] * 6, None), (4200, [None] * 6, 1), (4300, [float("nan")] * 6, 1), (None, [1.0] * 6, 1)]
    frame = spark.createDataFrame([(i, v, label, "x") for i, (v, label) in vectors.items()] + [(*row, "x") for row in odd],
                                  "vec_id long, embedding array<double>, label int, id string").repartition(4)
    scaled = {i: [int(x * 256 // 1) for x in v] for i, (v, _) in vectors.items()}
    expected = []
    for anchor in (i for i in vectors if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[anchor], other)), i) for i, other in scaled.items() if i != anchor)
        alike = [(-score, i) for score, i in scores if vectors[i][1] == vectors[anchor][1]][:5]
        others = [(-score, i) for score, i in scores if vectors[i][1] != vectors[anchor][1]]
        for score, positive in alike:
            window = [(other, i) for other, i in others if 80 * score <= 100 * other <= 100 * score][:5]
            expected += [(anchor, positive, rank, i, score, other) for rank, (other, i) in enumerate(window, 1)]
    assert len(expected) > 500
    got = hard_negatives(frame, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 100 == 0).count() == 0
    assert hard_negatives(frame.where("vec_id = 100"), F.col("vec_id") % 100 == 0).count() == 0


def test_captures_round_trip(spark, tmp_path):
    # Made-up pages; some hold what separates records in an archive.
    same = "<p>same page</p>" * 10
    pages = [(1, "http://a.example/x?y", same), (2, "http://b.example", same), (3, None, None), (4, "no url", "short"), (5, "http://c.example/ z", "short"),
             (6, "http://d.example/", "text WARC/1.1\r\n\r\n\r\nWARC/1.WARC/1.0\r\nContent-Length: 3\r\n\r\nabc é" * 5), (7, "http://e.example/", same)]
    frame = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, digest string")
    write_captures(frame, str(tmp_path / "w"))
    transactions = read_transactions(spark, str(tmp_path / "w" / "archives"))
    got = {row.page_id: row for row in captured_pages(transactions).collect()}
    assert {number: row.refers_to for number, row in got.items()} == {1: None, 2: 1, 3: None, 4: None, 5: None, 6: None, 7: 1}
    for number, _, html in pages:
        payload = (html or "").encode()
        assert (got[number].payload_bytes, got[number].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[number].record_type == ("revisit" if number in (2, 7) else "response")
    whole = {row.response.payload_digest: row.response.payload for row in transactions.where("response.type = 'response'").collect()}
    assert all(hashlib.sha256(payload).hexdigest() == digest for digest, payload in whole.items())
    assert transactions.where("request is null or metadata is null").isEmpty()
    write_captures(frame.limit(0), str(tmp_path / "none"))
    assert read_transactions(spark, str(tmp_path / "none" / "archives")).count() == 0


def test_every_row_is_a_capture(spark, tmp_path):
    # Made-up pages with repeated and missing ids, one of them there twice.
    same = "<p>same page</p>" * 10
    pages = [(1, "http://a.example/", "one"), (1, "http://a.example/", "two"), (2, "http://b.example/", same), (2, "http://b.example/", same),
             (None, "http://c.example/", same), (None, "http://d.example/", "three"), (None, None, None)]
    write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = captured_pages(read_transactions(spark, str(tmp_path / "w" / "archives"))).collect()
    digests = [(page, hashlib.sha256((html or "").encode()).hexdigest()) for page, _, html in pages]
    assert sorted(map(str, digests)) == sorted(str((row.page_id, row.payload_digest)) for row in got)
    assert sorted((row.page_id or 0, row.refers_to) for row in got if row.record_type == "revisit") == [(0, 2), (2, 2)]
