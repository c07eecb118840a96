"""The models behind the text operators against plain versions, and texts at the edges of their tables."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import license_scan, quality_votes
from tessera.llm.fertility_rules import token_measures
from tessera.llm.language_models import ORDER, CharacterModel, fit_models, identify_language, letter_stream, letter_table, packed_grams
from tessera.llm.source_mixing import mixed_sizes
from tessera.llm.word_arrays import SpanMemory, text_blocks


def plain_kneser_ney(text: str):
    """Probability of a character after three others, by the textbook formulas."""
    grams = Counter(text[i - ORDER + 1:i + 1] for i in range(ORDER - 1, len(text)))
    levels = {ORDER: grams}
    for length in range(ORDER - 1, 0, -1):  # how many different characters stand before
        levels[length] = Counter(gram[1:] for gram in levels[length + 1])
    discounts = {}
    for length, counts in levels.items():
        once, twice = (sum(count == n for count in counts.values()) for n in (1, 2))
        discounts[length] = once / (once + 2 * twice) if once else 0.5
    totals, kinds = defaultdict(int), defaultdict(int)
    for counts in levels.values():
        for gram, count in counts.items():
            totals[len(gram), gram[:-1]] += count
            kinds[len(gram), gram[:-1]] += 1

    def chance(gram: str) -> float:
        if not gram:
            return 1 / (len(levels[1]) + 1)
        size, context = len(gram), gram[:-1]
        if (size, context) not in totals:
            return chance(gram[1:])
        total, discount = totals[size, context], discounts[size]
        return max(0, levels[size][gram] - discount) / total + discount * kinds[size, context] / total * chance(gram[1:])
    return chance


def test_character_model_equals_the_formulas():
    draw = random.Random(2)
    text = " ".join("".join(draw.choices("aabcde", k=draw.randrange(1, 7))) for _ in range(300))
    stream, bounds, _ = letter_stream([text], letter_table())
    grams = packed_grams(stream, bounds)
    model = CharacterModel(*np.unique(grams, return_counts=True))
    chance = plain_kneser_ney("   " + " " + text)
    other = " abe xyz dcba a" + text[:50]
    stream, bounds, _ = letter_stream([other[1:]], letter_table())
    costs = model.costs(packed_grams(stream, bounds))
    padded = "   " + other
    assert costs == pytest.approx([-math.log(chance(padded[i:i + 4])) for i in range(len(other))])


def test_a_language_in_one_long_text_has_a_model(spark):
    # Made-up languages: one in many short texts, one mostly in a single long text.
    rows = [(i, "ka", "kala mano " * 20) for i in range(200)] + [(1000, "st", "stroft genk " * 5000), (1001, "st", "stroft")]
    for more in range(4):  # whatever the ids
        frame = spark.createDataFrame([(i + more * 5000, lang, text) for i, lang, text in rows], "doc_id long, lang string, text string")
        models = fit_models(frame)
        got = identify_language(spark.createDataFrame([(1, "genk stroft"), (2, "mano kala")], "doc_id long, text string"), models)
        assert {row.doc_id: row.lang_pred for row in got.collect()} == {1: "st", 2: "ka"}


def test_models_count_every_part_of_long_training_texts(spark):
    # Made-up language of 4 million characters, with a word of its own at another place of each text.
    draw = random.Random(4)
    texts = []
    for _ in range(200):
        words = ["kala", "mano"] * 2000
        words[draw.randrange(len(words))] = "".join(draw.choices("bcdfghjpqrstuvwxyz", k=8))
        texts.append(" ".join(words))
    model = fit_models(spark.createDataFrame([("ka", text) for text in texts], "lang string, text string")).models["ka"]
    stream, bounds, _ = letter_stream(texts, letter_table())
    grams, counts = np.unique(packed_grams(stream, bounds), return_counts=True)
    assert np.array_equal(model.seen[-1].keys, grams)
    assert np.array_equal(model.costs(grams), CharacterModel(grams, counts).costs(grams))


def test_context_ends_at_the_nearest_ideograph():
    def grams(text):
        stream, bounds, _ = letter_stream([text], letter_table())
        return ["".join(chr(int(key) >> 16 * back & 0xFFFF) for back in (3, 2, 1, 0)) for key in packed_grams(stream, bounds)]
    assert grams("漢字語ab cd") == ["    ", "   漢", "  漢字", "  字語", "  語a", " 語ab", "語ab ", "ab c", "b cd"]


def test_votes_equal_a_plain_count(spark):
    # Made-up texts of two kinds, with some words in common.
    draw = random.Random(6)
    kinds = ("alpha beta gamma delta common".split(), "ONE! TWO! THREE! common".split())
    texts = [(i, " ".join(draw.choices(kinds[i % 2], k=12))) for i in range(120)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    voters = quality_votes.fit_voters(frame, spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int"))
    got = {row.doc_id: row.score for row in quality_votes.score_quality(frame, voters).collect()}
    classes = quality_votes.character_classes()
    for number, text in texts[90:]:
        counts = next(quality_votes.term_counts(next(text_blocks(pa.array([text]))), classes))[0]
        place = (np.log1p(counts) * voters.weights) @ voters.axes
        near = sorted(((float(place @ other / np.linalg.norm(place)), label) for other, label in zip(voters.vectors, voters.labels)), reverse=True)
        weighed = [(max(0, cosine) ** quality_votes.SHARPNESS, label) for cosine, label in near[:quality_votes.NEIGHBOURS]]
        assert got[number] == pytest.approx(sum(w * label for w, label in weighed) / sum(w for w, _ in weighed), abs=0.02)


def test_all_labelled_texts_vote(spark):
    # Made-up texts, more than have a vote of their own; every 500th has a word that occurs nowhere else.
    texts = [(i, f"{'alpha beta gamma' if i % 2 else 'ONE! TWO!'} {chr(97 + i % 26) * 3}" + f" rare{i}" * (i % 500 == 0)) for i in range(5000)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    voters = quality_votes.fit_voters(frame, spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, quality int"))
    assert len(voters.labels) <= 2 * 2 ** quality_votes.CELL_BITS and voters.prior == 0.5
    assert [voters.shares[voters.labels == label].sum() for label in (0, 1)] == [2500, 2500]
    found = np.zeros(quality_votes.TERMS)
    for block in text_blocks(pa.array([text for _, text in texts])):
        for part in quality_votes.term_counts(block, quality_votes.character_classes()):
            found += (part > 0).sum(0)
    assert voters.weights == pytest.approx(np.log(5001 / (1 + found)) + 0.1, abs=1e-5)


def test_texts_are_not_shuffled_to_their_labels(spark):
    frame = spark.createDataFrame([(i, "some text") for i in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in (1, 2, 2, 5, 99)], "doc_id int, quality int")
    found = quality_votes.labelled_terms(frame, labels.hint("merge"), "text", "doc_id", "quality")
    assert sorted(row.label for row in found.collect()) == [0, 0, 1, 1]
    plan = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\) Exchange\b.*\nInput.*", plan)
    assert any("counts#" in step for step in shuffled) and not any("text#" in step for step in shuffled)


def test_texts_without_a_label_are_left_out_among_many_labels(spark):
    texts = spark.range(-5000, 1000).selectExpr("id", "'some text' text").unionAll(spark.sql("select 7L id, null text"))
    labels = spark.range(2_000_000).selectExpr("int(id) id", "1 label").unionAll(spark.sql("select 7 id, 0 label"))
    left = quality_votes.marked_texts(texts, labels)
    assert left.columns == ["id", "text"] and left.where("id >= 0").count() == 1001
    assert left.where("id < 0").count() < 1000


def test_sums_need_no_second_set_of_python_workers(spark, monkeypatch):
    # Functions on RDDs run in workers of their own, which would keep their memory beside those of DataFrame functions.
    frame = spark.range(5000).repartition(7)
    monkeypatch.setattr(type(frame), "rdd", property(lambda self: pytest.fail("opened as an RDD")))
    shape = (3, 1000)  # more than a slice
    found = quality_votes.summed(frame, lambda batch: np.arange(3000.0).reshape(shape) * batch.num_rows, shape)
    assert np.array_equal(found, np.arange(3000.0).reshape(shape) * 5000)
    assert not quality_votes.summed(frame.limit(0), lambda batch: np.ones(shape), shape).any()


def test_terms_of_many_texts_need_little_memory():
    texts = pa.array([f"word{i} " * 400 for i in range(2000)])
    tracemalloc.start()
    try:
        total = sum(len(part) for block in text_blocks(texts) for part in quality_votes.term_counts(block, quality_votes.character_classes()))
        assert total == 2000 and tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()


def test_terms_of_a_text_with_very_many_equal_words():
    for words in (65_535, 65_536, 200_000):
        block = next(text_blocks(pa.array(["", "same " * words])))
        empty, counts = next(quality_votes.term_counts(block, quality_votes.character_classes()))
        assert not empty.any() and (counts > 0).sum() == 7 and counts[quality_votes.TERMS - 1] == words - 1


def test_token_measures_of_large_vocabularies():
    ids = {"a": [70_000, 70_000 + (1 << 16)], "b": [4, 70_000]}
    known = SpanMemory(lambda words: [ids[word] for word in words])
    block = next(text_blocks(pa.array(["a b", "a"])))
    fallback = np.zeros(200_000, bool)
    fallback[4] = True
    tokens, share, entropy = token_measures(block, known, fallback)
    assert tokens.tolist() == [4, 2] and share.tolist() == [0.25, 0] and entropy == pytest.approx([1.5, 1])


def test_span_memory_is_bounded():
    memory = SpanMemory(lambda spans: [list(range(2000)) for _ in spans], limit=100)
    for first in range(0, 500, 10):
        block = next(text_blocks(pa.array([" ".join(f"w{i}" for i in range(first, first + 10))])))
        values, lengths = memory.expand(memory.find(block, block.starts, block.ends))
        assert values.sum() == 10 * 1999 * 1000 and lengths.tolist() == [2000] * 10
        assert len(memory.values) <= 10 * 100 + 10 * 2000


def test_targets_equal_a_plain_version(spark):
    # Made-up sources: several reach their limit, some have no words, one has no name.
    sizes = {"a": 10, "b": 1000, "c": 0, "d": 30, "e": 400, "f": 5, None: 77}
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())]
    for share in (0.1, 1.5, 1.9, 2.0, 5.0):
        got = {row.source: row.target for row in mixed_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                                             total_share=share).collect()}
        weights = dict(zip(sizes, (3, 1, 2, 3, 1, 2, 3)))
        rest, open_, targets = sum(sizes.values()) * min(share, 2), set(sizes), {}
        while open_:
            level = rest / sum(weights[source] for source in open_)
            full = {source for source in open_ if level * weights[source] >= 2 * sizes[source] - 1e-9}
            targets |= {source: 2 * sizes[source] if source in full else level * weights[source] for source in (full or open_)}
            rest -= sum(targets[source] for source in full)
            open_ = open_ - full if full else set()
        assert got == pytest.approx(targets)


def test_every_block_that_meets_a_template_is_found(spark):
    # Made-up texts of template words and others, in any order.
    draw = random.Random(8)
    templates = (("x", "one two three four five six seven"), ("y", "red green blue one two"))
    texts = [" ".join(draw.choices("one two three four five six seven red green blue of and".split(), k=draw.randrange(25))) for _ in range(400)]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), templates=templates)
    for row in got.collect():
        words, met = texts[row.doc_id].split(), set()
        for label, notice in templates:
            own, window = set(notice.split()), math.ceil(license_scan.BLOCK_RATIO * len(notice.split()))
            if any(len(own & set(words[i:i + window])) >= math.ceil(license_scan.THRESHOLD * len(own) - 1e-9) for i in range(len(words))):
                met.add(label)
        labels = set(filter(None, row.labels.split(",")))
        assert labels <= met and bool(labels) == bool(met)  # of overlapping notices only the best stays
