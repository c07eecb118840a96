"""License notices in texts, by phrases and by set similarity with notice templates.

A text block is any run of words up to ``BLOCK_RATIO`` times as long as the template. A block meets a
template if it holds at least a threshold's share of the template's distinct words. All such blocks are
found exactly: the template words are ordered by how often they occur in the whole corpus, and a block
that meets the threshold must hold one of the few rarest (its prefix), so only the words around those
are compared; texts too short for the threshold are skipped, and the number of template words nearby
bounds the overlap before windows are counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.word_arrays import NOT_ALPHANUMERIC, TextBlock, text_blocks, word_hash

#: Phrases that name a license wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices and opening sentences of public licenses, by label.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files the software to deal in the software without restriction"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of "
               "the license at http www apache org licenses license 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
            "gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
            "fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the "
             "gnu lesser general public license as published by the free software foundation"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license "
             "as published by the free software foundation"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse "
            "public license 2 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring "
            "rights to this work"),
)
THRESHOLD = 0.85
BLOCK_RATIO = 1.5


class Template:
    """One notice: its distinct words in the corpus-wide order of frequency, rarest first."""

    def __init__(self, label: str, notice: str, frequency: dict[str, int], threshold: float):
        words = notice.split()
        self.label, self.window = label, math.ceil(BLOCK_RATIO * len(words))
        ordered = sorted(set(words), key=lambda word: (frequency.get(word, 0), word))
        self.size = len(ordered)
        self.least = math.ceil(threshold * self.size - 1e-9)
        self.prefix = ordered[:self.size - self.least + 1]
        self.words = ordered


def best_overlap(places: np.ndarray, words: np.ndarray, anchor: int, window: int) -> int:
    """Most distinct words in a run of ``window`` words that covers the place ``anchor``.

    ``places`` (ascending) are where template words stand, and ``words`` which ones.
    """
    left, best, held = 0, 0, {}
    for right, place in enumerate(places):
        held[words[right]] = held.get(words[right], 0) + 1
        while place - places[left] >= window:
            held[words[left]] -= 1
            if not held[words[left]]:
                del held[words[left]]
            left += 1
        if places[left] <= anchor <= place:
            best = max(best, len(held))
    return best


def shortest_run(places: np.ndarray, words: np.ndarray, anchor: int, least: int) -> tuple[int, int]:
    """First and last place of the shortest run with ``least`` distinct words that covers ``anchor``.

    There must be one; ``places`` and ``words`` are those of ``best_overlap``.
    """
    left, held, best = 0, {}, (int(places[0]), int(places[-1]))
    for right, place in enumerate(places):
        held[words[right]] = held.get(words[right], 0) + 1
        while places[left] < anchor and (held[words[left]] > 1 or len(held) > least):
            held[words[left]] -= 1
            if not held[words[left]]:
                del held[words[left]]
            left += 1
        if place >= anchor and len(held) >= least and place - places[left] < best[1] - best[0]:
            best = int(places[left]), int(place)
    return best


def template_words(templates) -> list[str]:
    return sorted({word for _, notice in templates for word in notice.split()})


class WordTable:
    """Finds which of a fixed list of words stand where in a block."""

    def __init__(self, words: list[str]):
        hashes = np.array([word_hash(word) for word in words], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.low = np.zeros(1 << 16, bool)  # most other words already differ here
        self.low[(hashes & np.uint64(0xFFFF)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of listed words, and their numbers in the list."""
        places = np.flatnonzero(self.low[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[places]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[places]
        return places[same], self.order[at[same]]


def corpus_frequencies(texts: DataFrame, words: list[str]) -> dict[str, int]:
    """How often each listed word occurs in a one-column table of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, totals = WordTable(words), np.zeros(len(words), np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0), NOT_ALPHANUMERIC, lower_case=True):
                totals += np.bincount(table.find(block.word_hashes())[1], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(totals)], ["word", "n"])

    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word: row.n for row in counts.collect()}  # one row per template word


def phrase_starts(hashes: np.ndarray, rows: np.ndarray, phrase: str) -> np.ndarray:
    """Where the words of a phrase stand one after another within one text."""
    words = phrase.split()
    count = len(hashes) - len(words) + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    starts = np.flatnonzero(hashes[:count] == np.uint64(word_hash(words[0])))
    for place, word in enumerate(words[1:], 1):
        starts = starts[hashes[starts + place] == np.uint64(word_hash(word))]
    return starts[rows[starts] == rows[starts + len(words) - 1]]


def notices(block: TextBlock, hashes: np.ndarray, rows: np.ndarray, table: WordTable, numbers: dict[str, int],
            templates: list[Template]) -> Iterator[tuple[int, str, float, int, int, int]]:
    """Text, label, containment, template size, first and last word of every notice found in the block.

    The words are those of the shortest run that meets the threshold, so that a word missing in one notice
    does not stretch it into the next.
    """
    places, found = table.find(hashes)
    for template in templates:
        anchors = np.flatnonzero(np.isin(found, [numbers[word] for word in template.prefix]))
        wanted = np.array([numbers[word] for word in template.words])
        for at in anchors:
            place = places[at]
            first, last = block.word_bounds[rows[place]], block.word_bounds[rows[place] + 1]
            if last - first < template.least:
                continue
            near = slice(*np.searchsorted(places, (max(first, place - template.window + 1),
                                                   min(last, place + template.window))))
            if near.stop - near.start < template.least:
                continue
            own = np.isin(found[near], wanted)
            if own.sum() < template.least:
                continue
            overlap = best_overlap(places[near][own], found[near][own], place, template.window)
            if overlap >= template.least:
                start, end = shortest_run(places[near][own], found[near][own], place, template.least)
                yield (int(rows[place]), template.label, overlap / template.size, template.size,
                       int(start - first), int(end - first))


def separate(found: list[tuple[str, float, int, int, int]]) -> list[tuple[str, float, int, int, int]]:
    """One match for each place where a template is met: the shortest run, with the largest containment there.

    Other runs of the same template may reach into the notice before or after.
    """
    shares: dict[tuple, float] = {}
    owners: dict[tuple, tuple] = {}
    for label, share, size, start, end in sorted(found, key=lambda x: (x[4] - x[3], x[3], -x[1])):
        places = [(label, size, place) for place in range(start, end + 1)]
        own = next((owners[place] for place in places if place in owners), None)
        if own is None:
            own = (label, size, start, end)
            owners.update(dict.fromkeys(places, own))
        shares[own] = max(share, shares.get(own, 0.0))
    return [(label, share, size, start, end) for (label, size, start, end), share in shares.items()]


def strongest(found: list[tuple[str, float, int, int, int]]) -> dict[str, float]:
    """Labels of the notices that share no word with a better one.

    Notices of one license family share most words, so where several match the same words, the one with the
    largest containment counts, of equal ones the longest, then the densest. Notices side by side all count.
    """
    labels: dict[str, float] = {}
    taken: set[int] = set()
    for label, share, _, start, end in sorted(separate(found), key=lambda x: (-x[1], -x[2], x[4] - x[3], x[0], x[3])):
        if taken.isdisjoint(range(start, end + 1)):
            labels[label] = max(share, labels.get(label, 0.0))
            taken.update(range(start, end + 1))
    return labels


def scan_licenses(docs: DataFrame, text: str = "text", id_column: str = "doc_id", templates=TEMPLATES,
                  phrases: dict[str, str] = PHRASES, threshold: float = THRESHOLD) -> DataFrame:
    """License labels of every text, by phrases and by template containment.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. Returns
    ``id_column``, ``n_words``, ``n_base`` (phrases found), ``first_word`` and ``last_word`` (their
    smallest and largest starting word, from 0; null without any), ``base_labels``, ``labels`` (with
    those of the templates; both distinct, sorted and joined by commas, or empty) and ``score``: the
    largest containment found, 1 for a phrase, 0 for nothing. One row per input row, repeated rows
    included; a null or empty text has no words. Other columns are ignored. Texts are read twice (once
    for the word frequencies) and never shuffled.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    words = template_words(templates)
    frequency = corpus_frequencies(rows.select("text"), words)
    ordered = [Template(label, notice, frequency, threshold) for label, notice in templates]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, numbers = WordTable(words), {word: number for number, word in enumerate(words)}
        for batch in batches:
            for block in text_blocks(batch.column(1), NOT_ALPHANUMERIC, lower_case=True):
                hashes, word_rows = block.word_hashes(), block.word_rows()
                starts: dict[int, list[int]] = {}
                base: dict[int, set[str]] = {}
                for phrase, label in phrases.items():
                    for start in phrase_starts(hashes, word_rows, phrase):
                        row = int(word_rows[start])
                        starts.setdefault(row, []).append(int(start - block.word_bounds[row]))
                        base.setdefault(row, set()).add(label)
                matches: dict[int, list] = {}
                for row, *notice in notices(block, hashes, word_rows, table, numbers, ordered):
                    matches.setdefault(row, []).append(notice)
                out = []
                for row in range(block.rows):
                    own, places = base.get(row, set()), starts.get(row, [])
                    scored = strongest(matches.get(row, []))
                    out.append((len(places), min(places, default=None), max(places, default=None),
                                ",".join(sorted(own)), ",".join(sorted(own | scored.keys())),
                                1.0 if own else max(scored.values(), default=0.0)))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(np.diff(block.word_bounds)),
                     *(pa.array(column, kind) for column, kind in zip(zip(*out), kinds))],
                    ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return (rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_base long, "
                                  "first_word long, last_word long, base_labels string, labels string, score double")
            .withColumnRenamed("id", id_column))
