"""Text operators against plain Python versions, the vocabulary's own library, and exact round trips."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages, keep_one_of_each_group
from tessera.llm.byte_pair_counts import count_tokens
from tessera.llm.fertility_rules import fertility_rules
from tessera.llm.jaccard_join import near_duplicate_groups
from tessera.llm.language_models import fit_models, identify_language
from tessera.llm.license_scan import scan_licenses
from tessera.llm.quality_votes import fit_voters, score_quality
from tessera.llm.source_mixing import mix, mixed_sizes
from tessera.llm.unigram_pieces import decode_tokens, encode_texts

# Made-up texts: odd white space, several scripts, markers, control characters, repeated and long texts.
TEXTS = [None, "", " ", "a  b\nc <s> <unk> x\t y  ", "▁ x▁▁ ▁", "日本語テキスト 𝒳𝒳 مرحبا", "\x00\r\n ß", "x_² ².a --- ......",
         "the cat sat on the mat\nthe cat sat on the mat\nthe cat sat on the mat\n", "word " * 30_000, "z" * 20_000,
         "The quick brown fox jumps over the lazy dog.", "The quick brown fox jumps over the lazy dog."]
SHAPE = "doc_id long, text string, lang string, source string, id string, size string, token string, rate string, a int"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None, None if i % 3 else "s", None, "x", "y", "z", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], SHAPE).repartition(3).cache()


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_token_counts_equal_the_library(docs, vocabulary):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=vocabulary)
    got = count_tokens(docs, vocabulary)
    assert got.count() == len(TEXTS) + 1
    for number, row in by_id(got).items():
        text = TEXTS[number] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert row.over_limit == (row.n_tokens > 4096)
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_pieces_round_trip(docs, vocabulary):
    encoded = encode_texts(docs, vocabulary)
    decoded = by_id(decode_tokens(encoded, vocabulary))
    for number, row in by_id(encoded).items():
        text = TEXTS[number] or ""
        assert decoded[number].text == text.replace("▁", " ")
        assert row.restored == ("▁" not in text) and row.n_tokens == len(row.token_ids)
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_pieces_have_the_best_score(spark, vocabulary):
    from tessera.llm.piece_files import read_vocabulary
    from tessera.llm.unigram_pieces import Encoder, log_scores

    known = read_vocabulary(vocabulary)
    encoder, scores = Encoder(known), log_scores(known.scores)
    for word in ("▁hello", "▁unthinkable", "▁日本", "..."):
        best = [0.0] + [float("-inf")] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                if word[start:end] in scores:
                    best[end] = max(best[end], best[start] + scores[word[start:end]])
        assert sum(encoder.scores[piece] for piece in encoder.encode(word)) == pytest.approx(best[-1])


def test_word_rules(docs, vocabulary):
    got = by_id(fertility_rules(docs, vocabulary))
    for number, row in got.items():
        text = TEXTS[number] or ""
        words = text.encode().split()
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert row.n_words == len(words) and row.word_chars == sum(len(word.decode()) for word in words)
        assert row.n_symbols == sum(char in "#*$%&|<>" for char in text)
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_repeat_words == len(covered)
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.kept and row.base_failed)
    assert fertility_rules(docs.limit(0), vocabulary).count() == 0


def test_word_rules_follow_the_corpus(spark, vocabulary):
    # Made-up texts: word lists, a few with emoji, many copies of one, and words with marks or between bars.
    words = ("the river runs under old stone bridges while people walk home from market with bread apples letters and "
             "small gifts for children who wait near green doors watching clouds move over quiet hills").split()
    draw = random.Random(3)
    plain = [" ".join(draw.choices(words, k=150)) for _ in range(300)]
    emoji = [f"{text} 🪿" for text in plain[:40]]
    junk = [" ".join(word + draw.choice(["###", "", ""]) for word in draw.choices(words, k=110)) for _ in range(5)]
    junk += [" ".join(draw.choices(words, k=75)) + " | ".join(draw.choices(words, k=35)) for _ in range(5)]
    texts = plain + emoji + [plain[0]] * 1000 + junk
    got = by_id(fertility_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary))
    assert not any(row.base_failed for row in got.values())
    kept = [got[number].kept for number in range(len(texts))]
    assert sum(kept[:340]) >= 330 and not any(kept[-len(junk):])


def test_near_duplicates_equal_brute_force(spark):
    base = [f"w{i * i % 97} v{i}" for i in range(60)]  # made-up words
    texts = {1: None, 2: " ", 3: "one two", 4: "ONE two", 5: " ".join(base), 6: " ".join(base[:59]), 7: " ".join(base[:55]),
             8: " ".join(base[1:]), 9: " ".join(base[20:]), 10: " ".join(base).upper(), 11: "one two three four"}
    for number in range(12, 40):  # near copies with edits in different places
        texts[number] = " ".join(base[:number] + ["edit"] * (number % 3) + base[number:])
    rows = spark.createDataFrame([(i, t, i, "x") for i, t in texts.items()], "doc_id long, text string, id int, token string")
    for words, percent in ((3, 90), (5, 80)):
        sets = {}
        for number, text in texts.items():
            found = (text or "").lower().split()
            sets[number] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
        group = {number: number for number in texts}
        for _ in texts:
            for a in texts:
                for b in texts:
                    if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
        got = by_id(near_duplicate_groups(rows, shingle_words=words, percent=percent))
        assert {number: row.component_id for number, row in got.items()} == group
        assert {number: row.n_shingles for number, row in got.items()} == {n: len(s) for n, s in sets.items()}
    assert near_duplicate_groups(rows.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: a repeated row, copies without an id, and one id with two texts.
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(1, first), (1, first), (None, first), (None, second), (None, second), (3, third), (3, fourth), (2, fourth)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, first), (None, second), (3, third), (2, fourth)]))


def test_languages(spark, docs):
    # Made-up sentences of two artificial languages.
    rows = [(i, ("kala mano " if i % 2 else "stroft genk ") * (3 + i % 5), "ka" if i % 2 else "st") for i in range(60)]
    models = fit_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = by_id(identify_language(spark.createDataFrame(
        [(1, "mano kala kala mano"), (2, "GENK stroft!"), (3, None), (4, "12 !!"), (5, "日本語テキスト" * 20)], "doc_id long, text string"), models))
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["ka", "st", "und", "und"]
    assert [got[i].accepted for i in (1, 3, 4, 5)] == [True, False, False, False]
    assert all(0 <= row.score <= 1 for row in got.values())
    assert fit_models(docs) is None and {r.lang_pred for r in identify_language(docs, None).collect()} == {"und"}


def test_rare_texts_of_a_large_language_are_known(spark):
    # Made-up texts: 12 million characters of two words, and short texts in letters that occur nowhere else.
    rare = [(100 + i, (chr(0x561 + i) * 3 + " ") * 30) for i in range(20)]
    rows = spark.range(60).select(F.col("id").alias("doc_id"), F.repeat(F.lit("kala mano "), 20_000).alias("text"))
    rows = rows.union(spark.createDataFrame(rare, "doc_id long, text string")).withColumn("lang", F.lit("ka"))
    kept = keep_known_languages(spark, rows, "")
    assert sorted(row.doc_id for row in kept.select("doc_id").collect()) == [*range(60), *range(100, 120)]


def test_quality_votes(spark, docs):
    # Made-up good and bad texts: sentences, and words in capitals with marks.
    rows = [(i, "a plain sentence about things number %d." % i if i % 3 else "BUY!! NOW!! CHEAP!! %d!!" % i) for i in range(90)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(60)] + [(None, 1, 1), (61, None, 0)],
                                   "doc_id long, quality int, text string")
    got = by_id(score_quality(texts, fit_voters(texts, labels)))
    assert all(got[i].predicted == int(i % 3 > 0) for i in range(60, 90))
    assert all(0 <= row.score <= 1 for row in score_quality(docs, fit_voters(texts, labels)).collect())
    assert fit_voters(texts, labels.limit(0)) is None and score_quality(texts, None).first().score == 0.5


def test_source_mix(spark, docs):
    rows = [(i, "w " * (1 + i % 7), [None, "a", "b", "c"][i % 4], "x") for i in range(4000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, source string, rate string")
    got = mixed_sizes(texts)
    total = sum(1 + i % 7 for i in range(4000))
    sums = got.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.first("source_size").alias("size")).collect()
    assert sum(row.target for row in sums) == pytest.approx(1.5 * total)
    assert all(abs(row.taken - row.target) < 0.01 * total and row.target <= 2 * row.size + 1e-6 for row in sums)
    assert got.where("taken > 2 * size").isEmpty() and got.exceptAll(mixed_sizes(texts)).isEmpty()
    assert mix(texts).count() == got.agg(F.sum("copies")).first()[0] and mix(texts).columns == texts.columns
    assert mixed_sizes(docs).count() == len(TEXTS) + 1 and mixed_sizes(docs.limit(0)).count() == 0


def test_licenses(spark, docs):
    texts = ["Released under the MIT License.", "the Apache\nlicense; apache LICENSE", "Licensed under CC BY-NC 4.0.", None, "license mit",
             "filler " * 500 + "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the Software), to deal in the Software without restriction" + " filler" * 500]
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].labels for i in range(6)] == ["mit", "apache", "cc-by-nc", "", "", "mit"]
    assert [got[i].n_base for i in range(6)] == [1, 2, 0, 0, 0, 0]
    assert (got[1].first_word, got[1].last_word, got[3].first_word, got[0].n_words) == (1, 3, None, 5)
    assert scan_licenses(docs).count() == len(TEXTS) + 1 and scan_licenses(docs.limit(0)).count() == 0


def test_license_notices_side_by_side(spark):
    # Made-up notices: two or three licenses in a row, and members of one license family.
    texts = {"cc-by,mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
                          "Documentation is licensed under CC BY 4.0.",
             "cc-by-nc,cc-by-sa": "Text licensed under CC BY-SA 4.0, images licensed under CC BY-NC 4.0.",
             "cc-by-sa": "Licensed under CC BY-SA 4.0.",
             "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                    "License as published by the Free Software Foundation.",
             "gpl,lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                         "Public License as published by the Free Software Foundation.",
             "cc-by-nc,mpl": "This Source Code Form is subject to the terms of the Mozilla Public License 2.0. "
                             "Images are licensed under CC BY-NC v 4.0.",
             "cc-by,isc,unlicense": "This is free and unencumbered software released into the public domain. Permission to use, copy, "
                                    "modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
                                    "Licensed under CC BY 4.0."}
    rows = spark.createDataFrame([(wanted, text) for wanted, text in texts.items()], "doc_id string, text string")
    assert {row.doc_id: row.labels for row in scan_licenses(rows).collect()} == {wanted: wanted for wanted in texts}
