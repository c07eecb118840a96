"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model of order 4 over letters, with everything between
two words read as one space. The n-grams are packed into 64-bit keys and kept in sorted arrays, one set
per order and language. A text gets the language whose model needs the fewest nats per character. What
fits no model well enough, given how much each model's own text varies, is not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared_values import received, share

ORDER = 4
BITS = 16  # of one character in a key
SPACE = 0x20
UNKNOWN = "und"
#: From here on, scripts of ideographs and syllables: thousands of characters, each of which says as much as several letters.
LARGE_ALPHABETS = 0x2E80
BLOCK_CHARS = 1_000_000
#: Evidence of a text counts as that of at most this many characters in its score.
SCORED_CHARS = 40
#: How far above its model's mean a text may lie: in deviations of one character, and of the text's mean.
TOLERANCE = (0.5, 6.0)
#: In nats; little training text varies too little to judge by.
LEAST_DEVIATION = 0.5


def letter_table() -> np.ndarray:
    """For each 16-bit character its own code if it is a letter, else a space."""
    return np.array([code if chr(code).isalpha() else SPACE for code in range(1 << BITS)], np.uint64)


def letter_stream(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The characters of all texts, where each text begins, and its number of letters.

    Letters are in lower case, and every run of other characters is one space. Letters beyond 16 bits
    are told apart by their Unicode block only. Each text has a space before its first word.
    """
    lowered = [f" {text.lower()}" for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    starts = np.cumsum([0] + [len(text) for text in lowered])
    wide = codes >> BITS > 0
    stream = letters[np.where(wide, SPACE, codes)]
    if wide.any():
        far = codes[wide]
        stream[wide] = np.where([chr(code).isalpha() for code in far], 0xE000 + (far >> 8 & 0x7FF), SPACE)
    keep = stream != SPACE
    counts = np.diff(np.concatenate([[0], np.cumsum(keep)])[starts])
    keep[1:] |= keep[:-1]  # the first space after a letter
    keep[starts[:-1]] = True
    # a text may start with other characters: its own space already stands for them
    kept = np.concatenate([[0], np.cumsum(keep)])
    return stream[keep], kept[starts], counts


def packed_grams(stream: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each character, the key of it and the three before; spaces stand before a text.

    Of the three, spaces also stand for those before an ideograph or syllable: else nearly every passage in
    such a script would have n-grams of its own, and a model would grow with its text.
    """
    keys = stream.copy()
    place = np.arange(len(stream)) - np.repeat(bounds[:-1], np.diff(bounds))
    told = np.zeros(len(stream), bool)
    for back in range(1, ORDER):
        before = np.full(len(stream), SPACE, np.uint64)
        before[back:] = stream[:-back] if back < len(stream) else 0
        before[told | (place < back)] = SPACE
        told |= before >= LARGE_ALPHABETS
        keys |= before << np.uint64(BITS * back)
    return keys


def tail(keys: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of each key."""
    return keys & np.uint64((1 << BITS * order) - 1)


@dataclass
class Lookup:
    """Values by key, in a sorted array."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, missing: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), missing)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], missing)


class CharacterModel:
    """Interpolated Kneser-Ney model from the counts of distinct packed n-grams of order 4.

    Orders below the highest count how many different characters stand before an n-gram, not how often
    it occurs. Each order's discount comes from its numbers of n-grams counted once and twice.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        self.seen: list[Lookup] = []
        self.backoff: list[Lookup] = []
        keys, weights = grams, counts.astype(float)
        for length in range(ORDER, 0, -1):
            once, twice = (weights == 1).sum(), (weights == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            contexts, which, kinds = np.unique(keys >> np.uint64(BITS), return_inverse=True, return_counts=True)
            totals = np.bincount(which, weights)
            self.seen.insert(0, Lookup(keys, (weights - discount) / totals[which]))
            self.backoff.insert(0, Lookup(contexts, discount * kinds / totals))
            keys, weights = np.unique(tail(keys, length - 1), return_counts=True)
            weights = weights.astype(float)
        self.floor = 1.0 / (len(self.seen[0].keys) + 1)
        costs = self.costs(grams)
        self.mean = float(np.average(costs, weights=counts))
        self.deviation = max(LEAST_DEVIATION, float(np.sqrt(np.average((costs - self.mean) ** 2, weights=counts))))

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Nats that the last character of each key costs after the others."""
        chance = np.full(len(grams), self.floor)
        for length in range(1, ORDER + 1):
            keys = tail(grams, length)
            chance = (self.seen[length - 1].get(keys, 0.0)
                      + self.backoff[length - 1].get(keys >> np.uint64(BITS), 1.0) * chance)
        return -np.log(chance)


class HashedKeys:
    """Finds keys in an array sorted by their hashes; the hashes' top bits say where to look first."""

    FACTOR = np.uint64(0x9E3779B97F4A7C15)
    SHIFT = np.uint64(64 - 20)

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys * self.FACTOR)
        self.hashes = np.append(keys[self.order] * self.FACTOR, np.uint64(0))
        slots = self.hashes[:-1] >> self.SHIFT
        self.first = np.searchsorted(slots, np.arange(1 << 20, dtype=np.uint64)).astype(np.int32)
        self.probes = int(np.bincount(slots.astype(np.int64)).max())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its place in the sorted array, and which keys are not there."""
        hashes = keys * self.FACTOR
        at = self.first[(hashes >> self.SHIFT).astype(np.int64)]
        open_ = np.flatnonzero(self.hashes[at] != hashes)
        last = len(self.hashes) - 1
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            at[open_] = np.minimum(at[open_] + 1, last)
            open_ = open_[self.hashes[at[open_]] != hashes[open_]]
        return at, open_


class LanguageModels:
    """The models of all languages, with the costs of every n-gram that any of them has seen."""

    def __init__(self, models: dict[str, CharacterModel]):
        self.models = models
        self.names = list(models)
        keys = np.unique(np.concatenate([model.seen[-1].keys for model in models.values()]))
        self.keys = HashedKeys(keys)
        self.costs = [np.append(model.costs(keys)[self.keys.order], 0.0).astype(np.float32)
                      for model in models.values()]
        self.means, self.deviations = (np.array([getattr(model, name) for model in models.values()])
                                       for name in ("mean", "deviation"))

    def text_costs(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Nats of each text under each language."""
        at, new = self.keys.find(grams)
        kinds, which = np.unique(grams[new], return_inverse=True)
        totals = []
        for model, known in zip(self.models.values(), self.costs):
            costs = known[at]
            costs[new] = model.costs(kinds)[which]
            totals.append(np.add.reduceat(costs, bounds[:-1], dtype=np.float64))
        return np.stack(totals, axis=1)


def text_groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about BLOCK_CHARS characters, with the number of the first."""
    first, size, group = 0, 0, []
    for number, value in enumerate(column):
        text = value.as_py() or ""
        if group and size + len(text) > BLOCK_CHARS:
            yield first, group
            first, size, group = number, 0, []
        group.append(text)
        size += len(text)
    if group:
        yield first, group


def fit_models(examples: DataFrame) -> LanguageModels | None:
    """One model per language from the whole text of a table with ``lang`` and ``text``.

    Spark counts the n-grams; only the different ones of each language reach the driver. Rows without language
    or text take no part; without any other, the result is None.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in dict.fromkeys(langs):
                for _, texts in text_groups(batch.column(1).filter(pa.array(langs == lang))):
                    stream, bounds, _ = letter_stream(texts, letters)
                    grams, counts = np.unique(packed_grams(stream, bounds), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)],
                        ["lang", "gram", "n"])

    counted = (examples.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
               .mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    models = {}
    for lang in sorted(pc.unique(counted["lang"]).to_pylist()):
        rows = counted.filter(pc.field("lang") == lang)
        models[lang] = CharacterModel(rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy())
    return LanguageModels(models) if models else None


def identify_language(docs: DataFrame, models: LanguageModels | None, text: str = "text",
                      keep: tuple[Column | str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every text from the text alone.

    Returns the ``keep`` columns and ``lang_pred``, ``score`` (the share of the best language if all
    were equally likely, from at most ``SCORED_CHARS`` characters of evidence), ``nats_per_char`` and
    ``accepted``. A text that is null or has no letter gets ``und``, score 0, no cost, and is not
    accepted; without models every text does. Of equally good languages the first by name is taken.
    One row per input row; nothing is shuffled.
    """
    shared = share(docs.sparkSession, models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, letters = received(shared), letter_table()
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                stream, bounds, n_letters = letter_stream(texts, letters)
                known = (n_letters > 0) & (models is not None)
                if models is None:
                    names, score, least, fits = [], np.zeros(len(texts)), np.zeros(len(texts)), known
                    best = np.zeros(len(texts), int)
                else:
                    names, lengths = models.names, np.diff(bounds)
                    nats = models.text_costs(packed_grams(stream, bounds), bounds) / lengths[:, None]
                    best, least = nats.argmin(1), nats.min(1)
                    evidence = np.minimum(lengths, SCORED_CHARS)[:, None]
                    score = 1 / np.exp((least[:, None] - nats) * evidence).sum(1)
                    spread = TOLERANCE[0] + TOLERANCE[1] / np.sqrt(lengths)
                    fits = known & (least <= models.means[best] + spread * models.deviations[best])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)),
                     pa.array([names[at] if ok else UNKNOWN for at, ok in zip(best, known)]),
                     pa.array(np.where(known, score, 0.0)), pa.array(least, mask=~known), pa.array(fits)],
                    ["kept", "lang_pred", "score", "nats_per_char", "accepted"])

    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))
    kept = rows.schema["kept"].dataType.simpleString()
    return (rows.mapInArrow(predict, f"kept {kept}, lang_pred string, score double, nats_per_char double, accepted boolean")
            .select("kept.*", "lang_pred", "score", "nats_per_char", "accepted"))
