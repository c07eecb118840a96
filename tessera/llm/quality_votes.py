"""Quality scores by votes of the nearest labelled texts.

Texts are counted over hashed terms: words, runs of character classes (which tell prose from tables,
shouting or symbols) and words that repeat the one before. A singular value decomposition of labelled
texts turns the counts into short latent-semantic vectors. All labelled texts take part; where a label
has many, those that lie in the same cell of the latent space vote as one, with the weight of all. Every
text is compared with every voter, block by block, and the labels of the nearest ones are averaged by
their cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.context import work_dir
from tessera.llm.shared_values import received, share
from tessera.llm.word_arrays import TextBlock, text_blocks

#: Up to so many texts of a label vote on their own; of more, those of a cell vote together.
OWN_VOTES = 1500
CELL_BITS = 11  # a label has at most 2 ** CELL_BITS cells
SHAPE_TERMS, WORD_TERMS = 4096, 2048
TERMS = SHAPE_TERMS + WORD_TERMS + 1
RANK = 48
NEIGHBOURS = 25
SHARPNESS = 8  # power of the cosine that weighs a vote
ROWS = 256  # texts whose terms are laid out at once
UNIT = 2.0 ** -20  # sums are added up in whole units, so that their order doesn't matter
SLICE = 1 << 11  # numbers of a sum that are added up together
#: Ids of labelled texts are marked in so many words of 64 slots. Texts in other slots are left out before their terms are counted.
ID_WORDS = 1 << 18


def character_classes() -> np.ndarray:
    """Capital, small letter, digit, other and non-ASCII characters; punctuation marks stay distinct."""
    table = np.zeros(256, np.uint32)
    for byte in range(256):
        char = chr(byte)
        table[byte] = (1 if byte >= 0x80 or "a" <= char <= "z" else 2 if "A" <= char <= "Z" else
                       3 if char.isdigit() else 4 if byte < 0x20 else byte)
    return table


def term_counts(block: TextBlock, classes: np.ndarray) -> Iterator[np.ndarray]:
    """Terms by text: a row of TERMS counts for each text of the block, at most ``ROWS`` texts at a time."""
    rows = np.repeat(np.arange(block.rows), np.diff(block.bounds))
    words, word_rows = block.word_hashes(), block.word_rows()
    again = np.flatnonzero((words[1:] == words[:-1]) & (word_rows[1:] == word_rows[:-1]))
    terms = [(word_rows, SHAPE_TERMS + (words % np.uint64(WORD_TERMS)).astype(np.int64)),
             (word_rows[again], np.full(len(again), TERMS - 1))]
    shapes = classes[block.data]
    if len(shapes) > 3:
        runs = shapes[:-3]
        for back in range(1, 4):
            runs = runs * np.uint32(0x9E3779B1) + shapes[back:len(shapes) - 3 + back]
        runs = (runs * np.uint32(0x85EBCA6B)) >> np.uint32(20)
        within = rows[:-3] == rows[3:]
        terms.append((rows[:-3][within], runs[within].astype(np.int64)))
    for first in range(0, block.rows, ROWS):
        count = min(ROWS, block.rows - first)
        total = np.zeros(count * TERMS, np.float32)
        for own, places in terms:
            start, end = np.searchsorted(own, (first, first + count))
            total += np.bincount((own[start:end] - first) * TERMS + places[start:end], minlength=len(total))
        yield total.reshape(count, TERMS)


def normalised(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; rows of zeros stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class Voters:
    """Labelled vectors and the way to place other texts among them."""

    weights: np.ndarray  # of each term
    axes: np.ndarray  # terms by latent dimensions
    vectors: np.ndarray
    labels: np.ndarray
    shares: np.ndarray  # how many labelled texts each voter stands for
    prior: float

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Mean label of each text's nearest voters, weighted by similarity."""
        near = normalised(normalised(np.log1p(counts) * self.weights) @ self.axes) @ self.vectors.T
        many = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, many - 1, axis=1)[:, :many]
        votes = np.maximum(np.take_along_axis(near, best, 1), 0).astype(float) ** SHARPNESS * self.shares[best]
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[best]).sum(1) / np.where(total > 0, total, 1), self.prior)


def weighted_terms(batch: pa.RecordBatch, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Weighted terms of the batch's texts, in rows of length one; at most ``ROWS`` texts at a time, each time in the same array."""
    bounds = batch.column("terms").offsets.to_numpy()
    terms, counts = (batch.column(name).values.to_numpy()[bounds[0]:bounds[-1]] for name in ("terms", "counts"))
    rows = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    values = np.log1p(counts) * weights[terms]
    lengths = np.sqrt(np.bincount(rows, values ** 2, batch.num_rows))
    values = (values / np.maximum(lengths, 1e-12)[rows]).astype(np.float32)
    part = np.zeros((ROWS, TERMS), np.float32)
    for first in range(0, batch.num_rows, ROWS):
        some = slice(*np.searchsorted(rows, (first, first + ROWS)))
        part[rows[some] - first, terms[some]] = values[some]
        yield part[:batch.num_rows - first]
        part[rows[some] - first, terms[some]] = 0


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of an array of this shape that ``measure`` gives for each batch of a table.

    Every task adds up its own rows, and the tasks' sums are added up slice by slice, so the driver gets one array.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.rint(measure(batch) / UNIT).astype(np.int64)
        flat = total.ravel()
        yield packed({place: flat[place:place + SLICE] for place in range(0, len(flat), SLICE)})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[place] = sums.get(place, 0) + np.frombuffer(part.as_py(), np.int64)
        yield packed(sums)

    def packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([part.tobytes() for part in parts.values()], pa.binary())],
                                          ["place", "part"])

    kind = "place int, part binary"
    found = rows.mapInArrow(add, kind).repartition("place").mapInArrow(merge, kind).toArrow()
    total = np.zeros(int(np.prod(shape)), np.int64)
    for place, part in zip(found.column(0).to_pylist(), found.column(1)):
        total[place:place + SLICE] = np.frombuffer(part.as_py(), np.int64)
    return total.reshape(shape) * UNIT


def latent_axes(examples: DataFrame, weights: np.ndarray, size: int) -> np.ndarray:
    """The leading right singular vectors of all examples' weighted terms, by subspace iteration."""
    axes = np.random.default_rng(7).normal(size=(TERMS, min(RANK + 8, size))).astype(np.float32)
    for _ in range(5):
        axes, _ = np.linalg.qr(summed(
            examples, lambda batch, axes=axes: sum(part.T @ (part @ axes) for part in weighted_terms(batch, weights)),
            axes.shape))
        axes = axes.astype(np.float32)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        placed = [part @ axes for part in weighted_terms(batch, weights)]
        return sum(part.T @ part for part in placed)
    _, turn = np.linalg.eigh(summed(examples, products, (axes.shape[1],) * 2))
    return (axes @ turn[:, ::-1])[:, :RANK].astype(np.float32)


def id_slot(ids: Column) -> Column:
    return F.pmod(F.xxhash64(ids), F.lit(64 * ID_WORDS))


def marked_texts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The texts whose id shares a slot with an id of ``known``: all that are known, and few others.

    Each broadcast row marks 64 slots, and there are at most ``ID_WORDS`` rows, however many labels there are.
    """
    slots = known.select(id_slot(F.col("id").try_cast(texts.schema["id"].dataType)).alias("slot"))
    marks = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("marks"))
    return (texts.withColumn("slot", id_slot(F.col("id"))).withColumn("word", F.expr("slot div 64"))
            .join(F.broadcast(marks), "word").where("getbit(marks, int(slot % 64)) = 1").select(*texts.columns))


def labelled_terms(docs: DataFrame, labels: DataFrame, text: str, id_column: str, label: str) -> DataFrame:
    """Label (0 or 1), terms and their counts of every labelled text.

    Terms are counted where the texts lie, so only the counts are shuffled to the labels.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = character_classes()
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = [(np.flatnonzero(row), row[row > 0]) for part in term_counts(block, classes) for row in part]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array([terms for terms, _ in found], pa.list_(pa.int16())),
                     pa.array([counts for _, counts in found], pa.list_(pa.float32()))], ["id", "terms", "counts"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType
    counted = marked_texts(texts, known).mapInArrow(count, f"id {kind.simpleString()}, terms array<smallint>, counts array<float>")
    return counted.join(known, "id").select("label", "terms", "counts")


def fit_voters(docs: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id",
               label: str = "quality", own_votes: int = OWN_VOTES) -> Voters | None:
    """Voters from all labelled texts.

    ``labels`` has one row per labelled id. A label (0 or 1) with at most ``own_votes`` texts has a voter for each;
    otherwise texts on the same side of the mean in each of the first ``CELL_BITS`` dimensions share one, at the mean
    of their places. Null labels and ids without a text take no part. Returns None if nothing is left.
    """
    folder = work_dir(docs.sparkSession, "labelled")
    labelled_terms(docs, labels, text, id_column, label).write.parquet(folder)
    examples = docs.sparkSession.read.parquet(folder)
    totals = {row.label: row.n for row in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return None
    size = sum(totals.values())
    found = summed(examples, lambda batch: np.bincount(batch.column("terms").flatten(), minlength=TERMS), (TERMS,))
    weights = (np.log((1 + size) / (1 + found)) + 0.1).astype(np.float32)
    axes = latent_axes(examples, weights, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                placed = normalised(np.concatenate([part @ axes for part in weighted_terms(batch, weights)]))
                yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(placed), pa.list_(pa.float32()))], ["label", "vector"])

    examples.mapInArrow(place, "label int, vector array<float>").write.parquet(f"{folder}-places")
    places = docs.sparkSession.read.parquet(f"{folder}-places")
    dimensions = [F.col("vector")[at] for at in range(axes.shape[1])]
    middle = places.agg(*[F.round(F.avg(value), 6) for value in dimensions[:CELL_BITS]]).first()
    many = [value for value, n in totals.items() if n > own_votes]
    voters = (places.withColumn("cell", F.array(*[value > least for value, least in zip(dimensions, middle)]))
              .withColumn("own", F.when(~F.col("label").isin(many), F.monotonically_increasing_id()))
              .groupBy("label", "cell", "own").agg(F.count("*").alias("n"), F.array(*[F.avg(value) for value in dimensions]).alias("vector"))
              .orderBy("label", "vector").select("label", "n", "vector").toArrow())
    values, shares = (voters[name].to_numpy().astype(float) for name in ("label", "n"))
    return Voters(weights, axes, normalised(np.array(voters["vector"].to_pylist(), np.float32)), values, shares,
                  float(np.average(values, weights=shares)))


def score_quality(docs: DataFrame, voters: Voters | None, text: str = "text",
                  keep: tuple[Column | str, ...] = ("doc_id",), threshold: float = 0.3) -> DataFrame:
    """Score every text from 0 to 1: the higher, the likelier label 1.

    Returns the ``keep`` columns, ``score`` and ``predicted`` (1 from ``threshold`` on). A null or empty
    text resembles no voter and gets the share of label 1 among the labels; without voters every text
    gets 0.5. One row per input row; nothing is shuffled.
    """
    shared = share(docs.sparkSession, voters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters, classes = received(shared), character_classes()
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                scores = (np.full(block.rows, 0.5) if voters is None else
                          np.concatenate([voters.score(part) for part in term_counts(block, classes)]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(scores.clip(0, 1))], ["kept", "score"])

    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))
    return (rows.mapInArrow(score, f"kept {rows.schema['kept'].dataType.simpleString()}, score double")
            .select("kept.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
