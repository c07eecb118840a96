"""Quality rules from word counts and from how well a public vocabulary fits a text.

A tokeniser trained on ordinary text needs more tokens, more byte pieces or a few tokens over and over
for text that is not ordinary. Three measures say so: characters per token, the share of byte-fallback
tokens, and the entropy of the distribution of tokens, all taken over the text's words. What passes
follows from the corpus: a text must not lie far outside the middle half of the texts of its script and
length. A fixed band for each script holds besides, and counts the more the fewer such texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.context import work_dir
from tessera.llm.piece_files import read_vocabulary
from tessera.llm.word_arrays import WHITE_SPACE, SpanMemory, TextBlock, byte_set, mixed, sequence_hashes, text_blocks

SYMBOLS = byte_set(*[(ord(symbol), ord(symbol)) for symbol in "#*$%&|<>"])
CONTINUATION = byte_set((0x80, 0xBF))


@dataclass(frozen=True)
class Band:
    """What passes: characters per token, byte-fallback share, and entropy as a share of its ceiling.

    The ceiling is the entropy of as many distinct tokens as the text has, up to ``ENTROPY_TOKENS``.
    """

    chars_per_token: tuple[float, float]
    most_fallback: float
    least_entropy: float


ENTROPY_TOKENS = 1024

#: First UTF-8 bytes of the letters of each script.
SCRIPTS = {
    "latin": byte_set((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)),
    "greek": byte_set((0xCE, 0xCF)),
    "cyrillic": byte_set((0xD0, 0xD3)),
    "hebrew": byte_set((0xD6, 0xD7)),
    "arabic": byte_set((0xD8, 0xDB)),
    "indic": byte_set((0xE0, 0xE0)),
    "cjk": byte_set((0xE3, 0xE9)),
    "hangul": byte_set((0xEA, 0xED)),
}

#: How far outside the quartiles a text may lie, in distances between them (Tukey's rule for outliers).
FENCE = 1.5
#: How many texts the limits of the whole script count as, next to those of a group.
PRIOR_TEXTS = 10

#: The vocabularies at hand are mostly Latin, so other scripts get wider bands.
BANDS = {
    "latin": Band((1.0, 8.0), 0.15, 0.58),
    "greek": Band((0.5, 8.0), 0.3, 0.4),
    "cyrillic": Band((0.8, 8.0), 0.2, 0.4),
    "hebrew": Band((0.5, 8.0), 0.3, 0.35),
    "arabic": Band((0.5, 8.0), 0.3, 0.35),
    "indic": Band((0.25, 8.0), 0.9, 0.3),
    "cjk": Band((0.3, 8.0), 0.8, 0.4),
    "hangul": Band((0.3, 8.0), 0.9, 0.35),
    "none": Band((0.5, 8.0), 0.5, 0.4),
}

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "script string, n_tokens long, chars_per_token double, fallback_share double, "
            "token_entropy double, in_band boolean")


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(keys), bool)
    return again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys


def repeated_words(block: TextBlock, window: int = 5) -> np.ndarray:
    """Words of each text that lie in a window of words found twice or more in that text."""
    rows = block.word_rows()
    runs = sequence_hashes(block.word_hashes(), window)
    if not len(runs):
        return np.zeros(block.rows, np.int64)
    whole = np.flatnonzero(rows[:len(runs)] == rows[window - 1:])  # runs within one text
    again = whole[repeated(runs[whole] ^ mixed(rows[whole].astype(np.uint64) + np.uint64(1)))]
    begun, ended = (np.bincount(at, minlength=len(rows) + 1)[:-1] for at in (again, again + window))
    return np.bincount(rows[np.cumsum(begun - ended) > 0], minlength=block.rows)


def repeated_lines(block: TextBlock) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of that text."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.union1d(block.bounds[:-1][np.diff(block.bounds) > 0], breaks + 1)
    starts = starts[starts < len(block.data)]
    ends = np.minimum(np.append(breaks, len(block.data))[np.searchsorted(breaks, starts)],
                      block.bounds[np.searchsorted(block.bounds, starts, "right")])
    worded = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[worded], ends[worded]
    rows = np.searchsorted(block.bounds, starts, "right") - 1
    keys = block.span_hashes(starts, ends) ^ mixed(rows.astype(np.uint64) + np.uint64(1))
    first = np.unique(keys, return_index=True)[1]
    return np.bincount(rows, minlength=block.rows) - np.bincount(rows[first], minlength=block.rows)


def scripts(block: TextBlock) -> list[str]:
    """The script that most words of each text start in; "none" without letters there."""
    names = [*SCRIPTS, "none"]
    table = np.full(256, len(SCRIPTS), np.int64)
    for number, own in enumerate(SCRIPTS.values()):
        table[own] = number
    counts = np.bincount(block.word_rows() * len(names) + table[block.data[block.starts]],
                         minlength=block.rows * len(names)).reshape(block.rows, len(names))
    counts[:, -1] = 0
    return [names[best] if most else "none" for best, most in zip(counts.argmax(1), counts.max(1))]


def token_measures(block: TextBlock, known: SpanMemory, fallback: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of tokens, byte-fallback share and token entropy in bits of every text."""
    tokens, lengths = known.expand(known.find(block, block.starts, block.ends))
    keys = np.repeat(block.word_rows(), lengths) << 32 | tokens
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(first, append=len(keys)).astype(float)
    rows, kinds = keys[first] >> 32, keys[first] & 0xFFFFFFFF
    totals = np.bincount(rows, counts, block.rows)
    some = np.maximum(totals, 1)
    return (totals.astype(np.int64), np.bincount(rows, counts * fallback[kinds], block.rows) / some,
            np.log2(some) - np.bincount(rows, counts * np.log2(counts), block.rows) / some)


def in_band(band: Band, n_tokens: int, chars_per_token: float, fallback: float, entropy: float) -> bool:
    ceiling = np.log2(max(2, min(n_tokens, ENTROPY_TOKENS)))
    return bool(band.chars_per_token[0] <= chars_per_token <= band.chars_per_token[1]
                and fallback <= band.most_fallback and entropy >= band.least_entropy * ceiling)


#: For each limit: the measure in a group and in the whole script, the side that it is on, and the band's own value.
#: Entropy grows with the length of a text, so texts of all lengths are compared by its share of the ceiling.
LIMITS = (
    ("least_chars", "chars_per_token", "chars_per_token", -1, lambda band: band.chars_per_token[0]),
    ("most_chars", "chars_per_token", "chars_per_token", 1, lambda band: band.chars_per_token[1]),
    ("most_fallback", "some_fallback", "some_fallback", 1, lambda band: band.most_fallback),
    ("least_entropy", "token_entropy", "entropy_share", -1, lambda band: band.least_entropy),
)


def corpus_limits(measured: DataFrame, bands: dict[str, Band]) -> DataFrame:
    """What passes among the texts of each ``script`` and ``length``: one row for each of these groups.

    A group's limits lie outside the quartiles of its texts' measures. They are averaged with the limits of the
    whole script, and those with the script's band, each of which counts as ``PRIOR_TEXTS`` texts. So limits follow
    the corpus the closer the more texts there are, and no number of texts changes them abruptly. Copies of a text
    count once. Most texts have no byte-fallback tokens, so that limit comes from the texts that have some.
    Values are rounded, which bounds what a group gathers however many texts it has.
    """
    def fences(keys: list[str], level: str) -> DataFrame:
        columns = [F.avg("ceiling").alias("ceiling")] if level == "group" else []
        for name, *measures, side, _ in LIMITS:
            measure = measures[level == "script"]
            low, high = (F.percentile(F.round(measure, 3), F.lit(share)) for share in (0.25, 0.75))
            columns += [((high if side > 0 else low) + side * FENCE * (high - low)).alias(f"{name}_{level}"),
                        F.count(measure).alias(f"{name}_{level}_texts")]
        return distinct.groupBy(*keys).agg(*columns)

    def averaged(name: str, level: str, prior: Column) -> Column:
        texts = F.col(f"{name}_{level}_texts")
        return (texts * F.coalesce(f"{name}_{level}", F.lit(0.0)) + PRIOR_TEXTS * prior) / (texts + PRIOR_TEXTS)

    distinct = measured.dropDuplicates(["text_hash"])
    limits = []
    for name, *_, of_band in LIMITS:
        band = F.create_map(*[F.lit(x) for script, own in bands.items() for x in (script, float(of_band(own)))])[F.col("script")]
        whole = averaged(name, "script", band)
        limits.append(averaged(name, "group", whole * F.col("ceiling") if name == "least_entropy" else whole).alias(name))
    return fences(["script", "length"], "group").join(fences(["script"], "script"), "script").select("script", "length", *limits)


def fertility_rules(docs: DataFrame, vocabulary_path: str, text: str = "text", id_column: str = "doc_id",
                    bands: dict[str, Band] = BANDS) -> DataFrame:
    """Word counts, vocabulary measures and a verdict for every text.

    Returns ``id_column``, the word counts ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (under 10 words, or over a
    fifth of them repeated), ``kept`` (the base rules, the script's band and the limits from the corpus
    all pass), and the measures behind the verdict. One row per input row, repeated rows included. A null
    or empty text has no words and is not kept. Other columns are ignored, whatever their names. Texts are
    read once, when this is called; their measures are stored in a work folder, and only those are shuffled.
    """
    byte_ids = list(read_vocabulary(vocabulary_path).byte_ids)
    with open(vocabulary_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        fallback = np.zeros(library.get_piece_size(), bool)
        fallback[byte_ids] = True
        known = SpanMemory(lambda words: library.encode(words, num_threads=1))
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                lengths = (np.diff(block.bounds) - block.count(np.flatnonzero(CONTINUATION[block.data]))
                           - block.count(np.flatnonzero(WHITE_SPACE[block.data])))
                script = scripts(block)
                tokens, share, entropy = token_measures(block, known, fallback)
                per_token = lengths / np.maximum(tokens, 1)
                passed = [in_band(bands[own], *measures)
                          for own, *measures in zip(script, tokens, per_token, share, entropy)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(block.first, block.rows) for name in ("id", "text_hash")),
                     *map(pa.array, (np.diff(block.word_bounds), lengths,
                                     block.count(np.flatnonzero(SYMBOLS[block.data])), repeated_lines(block),
                                     repeated_words(block), script, tokens, per_token, share, entropy, passed))],
                    ["id", "text_hash", *(field.split()[0] for field in MEASURES.split(", "))])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    folder = work_dir(docs.sparkSession, "text_measures")
    (rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, text_hash long, {MEASURES}")
     .withColumn("base_failed", failed).withColumn("length", F.length(F.bin("n_tokens")))  # doubles from one to the next
     .write.parquet(folder))
    ceiling = F.log2(F.greatest(F.lit(2), F.least("n_tokens", F.lit(ENTROPY_TOKENS))))
    measured = docs.sparkSession.read.parquet(folder).withColumns({
        "ceiling": ceiling, "entropy_share": F.col("token_entropy") / ceiling,
        "some_fallback": F.when(F.col("fallback_share") > 0, F.col("fallback_share"))})
    limits = corpus_limits(measured.where(~F.col("base_failed")), bands)
    kept = (~F.col("base_failed") & F.col("in_band") & F.col("chars_per_token").between(F.col("least_chars"), F.col("most_chars"))
            & (F.col("fallback_share") <= F.col("most_fallback")) & (F.col("token_entropy") >= F.col("least_entropy")))
    return (measured.join(F.broadcast(limits), ["script", "length"], "left")
            .select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"),
                    "script", "n_tokens", "chars_per_token", "fallback_share", "token_entropy"))
