"""Searches by inner product over an index that stays where it is while the questions come to it.

An index assigns every vector to a cell. Cells are put together to parts of bounded size, or cut into several,
and each part becomes one partition. A question is sent to the parts with cells that may hold an answer, so the
index is shuffled once however many questions there are. A task holds the vectors of its part and takes the
questions as they stream in.

A question asks for the highest scores within one or several windows. What is special to an index, the highest
score that each cell may hold for a question, is a function that the index passes in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.word_arrays import U64, mixed

#: Vectors in a part, at most on average, and the fewest worth a task of their own.
PART_ROWS, LEAST_PART_ROWS = 200_000, 5_000
#: Vectors and questions multiplied at once.
BLOCK_ROWS, QUESTION_ROWS = 4096, 1024
#: Vectors that are drawn to build an index and to give every question a first lower bound.
SAMPLE = 4096
LONG = np.iinfo(np.int64)
INDEX = "id long, label long, v binary, cell int, part int"
QUESTION = "id long, label long, v binary, lows array<long>, highs array<long>"


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    limit = F.lit(float("inf"))
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < limit), F.lit(False)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column; short ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width).astype(np.float64)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def packed(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def unpacked(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


def products(some: np.ndarray, others: np.ndarray, wide: bool) -> np.ndarray:
    """Exact inner products of rows of whole numbers; ``wide`` if they may pass 2**53."""
    if wide:
        return some.astype(np.int64) @ others.astype(np.int64).T
    return (some.astype(np.float64) @ others.astype(np.float64).T).astype(np.int64)


def best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best of each group: highest score first, then smallest id."""
    order = np.lexsort((ids, -scores, groups))
    groups = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(groups, groups) < k]


class Vectors:
    """The rows of a table that take part in a search, as whole numbers floor(``factor`` * x).

    ``rows`` has ``id``, ``label``, the raw vector ``v`` and whether it is a question. ``sample`` holds ids, labels and scaled vectors
    of a fixed share of rows, at most ``SAMPLE``.
    """

    def __init__(self, table: DataFrame, is_question: Column, id_column: str, vector: str, factor: int, label: str | None = None):
        name = lambda column: F.col(f"`{column}`")
        self.factor = factor
        self.rows = (table.where(name(id_column).isNotNull() & finite(name(vector)))
                     .select(name(id_column).cast("long").alias("id"),
                             (name(label) if label else F.lit(None)).cast("long").alias("label"), name(vector).alias("v"),
                             is_question.alias("is_question")))
        if label:
            self.rows = self.rows.where("label is not null")
        square = F.aggregate("v", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * factor, 2))
        self.count, width, largest = self.rows.agg(F.count("*"), F.max(F.size("v")), F.max(square)).first()
        self.width, largest = max(1, width or 0), largest or 0.0
        if largest >= 2.0 ** 62:
            raise ValueError("the inner product of the longest vectors, times the square of the factor, does not fit a long")
        self.wide = largest >= 2.0 ** 52
        self.kind = np.float32 if largest < 2.0 ** 48 else np.float64  # holds every component exactly
        drawn = (self.rows.select("id", "label", "v").orderBy(F.xxhash64("id"), "id", "v").limit(SAMPLE).toArrow().combine_chunks())
        self.sample = ((np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, self.width))) if not drawn.num_rows else
                       (drawn.column("id").to_numpy(), drawn.column("label").fill_null(0).to_numpy(),
                        np.floor(matrix(drawn.column("v").chunk(0), self.width) * factor)))

    def questions(self) -> DataFrame:
        """The questions, each id once: with the smallest of its labels and vectors."""
        return self.rows.where("is_question").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*")

    def extents(self, measure: Callable[[Any, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]], index: Any, size: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lowest value, highest value and number of values of each of ``size`` keys, over all vectors.

        ``measure(index, vectors)`` yields arrays of keys and of values.
        """
        shared, width, factor = self.rows.sparkSession.sparkContext.broadcast(index), self.width, self.factor

        def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            low, high, count = np.full(size, np.inf), np.full(size, -np.inf), np.zeros(size, np.int64)
            for batch in batches:
                if batch.num_rows:
                    for keys, values in measure(shared.value, np.floor(matrix(batch.column(0), width) * factor)):
                        np.minimum.at(low, keys, values)
                        np.maximum.at(high, keys, values)
                        count += np.bincount(keys, minlength=size)
            seen = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(low[seen]), pa.array(high[seen]), pa.array(count[seen])],
                                             ["key", "low", "high", "count"])

        low, high, count = np.full(size, np.inf), np.full(size, -np.inf), np.zeros(size, np.int64)
        parts = self.rows.select("v").mapInArrow(collect, "key long, low double, high double, count long")
        for row in parts.groupBy("key").agg(F.min("low"), F.max("high"), F.sum("count")).collect():
            low[row[0]], high[row[0]], count[row[0]] = row[1:]
        return low, high, count


def shares(cell_rows: np.ndarray, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """The first part of every cell and the number of parts that it is spread over.

    Small cells that follow each other share a part; a cell larger than a part gets several of its own.
    """
    size = min(PART_ROWS, max(LEAST_PART_ROWS, -(-int(cell_rows.sum()) // tasks)))
    first, pieces, part, filled = np.zeros(len(cell_rows), np.int64), np.ones(len(cell_rows), np.int64), 0, 0
    for cell, rows in enumerate(cell_rows.tolist()):
        if filled and filled + rows > size:
            part, filled = part + 1, 0
        first[cell], pieces[cell] = part, max(1, -(-rows // size))
        filled += rows
        if pieces[cell] > 1:
            part, filled = part + int(pieces[cell]), 0
    return first, pieces


def search_parts(vectors: Vectors, questions: DataFrame, cell_rows: np.ndarray, cells_of: Callable[[Any, np.ndarray], np.ndarray],
                 highest: Callable[[Any, np.ndarray, np.ndarray, np.ndarray], np.ndarray], index: Any, k: int,
                 same_label: bool | None = None) -> DataFrame:
    """The ``k`` best rows in every window of every question: ``question``, ``window``, ``rank``, ``id``, ``score``.

    ``questions`` has an id, a label, the raw vector ``v`` and the inclusive bounds ``lows`` and ``highs`` of its
    windows. A row with the question's own id is no answer; ``same_label`` asks for rows with the question's
    label (true) or with others (false). ``cells_of(index, vectors)`` gives the cell of each vector, and
    ``highest(index, questions, lows, highs)`` the highest score that each cell may hold for each question,
    minus infinity for a cell without any score from its low to its high. ``cell_rows`` says how many vectors each
    cell has. ``index`` must consist of arrays, numbers, lists and tuples, so that tasks can read it.
    """
    spark, width, wide, kind = vectors.rows.sparkSession, vectors.width, vectors.wide, vectors.kind
    first, pieces = shares(cell_rows, spark.sparkContext.defaultParallelism)
    parts = int((first + pieces).max(initial=1))
    shared = spark.sparkContext.broadcast((index, first, pieces, vectors.sample))
    factor = vectors.factor

    def scaled(column: pa.Array) -> np.ndarray:
        return np.floor(matrix(column, width) * factor)

    def fits(labels: np.ndarray, ids: np.ndarray, other_labels: np.ndarray, other_ids: np.ndarray) -> np.ndarray:
        found = ids[:, None] != other_ids
        return found if same_label is None else found & ((labels[:, None] == other_labels) == same_label)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give every vector its cell and part."""
        index, first, pieces, _ = shared.value
        for batch in batches:
            if batch.num_rows:
                own = scaled(batch.column(2))
                cells = cells_of(index, own)
                turn = (mixed(batch.column(0).to_numpy().astype(U64)) % pieces[cells].astype(U64)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), packed(own.astype(kind)), pa.array(cells.astype(np.int32)),
                     pa.array((first[cells] + turn).astype(np.int32))], ["id", "label", "v", "cell", "part"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Raise the lower bounds by what the sample holds, and address each question to the parts it needs."""
        index, first, pieces, (sample_ids, sample_labels, sample) = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, QUESTION_ROWS):
                batch = whole.slice(start, QUESTION_ROWS)
                ids, labels = batch.column(0).to_numpy(), batch.column(1).fill_null(0).to_numpy()
                own, lows, highs = scaled(batch.column(2)), windows(batch.column(3), LONG.max), windows(batch.column(4), LONG.min)
                scores = products(own, sample, wide)
                able = fits(labels, ids, sample_labels, sample_ids)
                for window in range(lows.shape[1] if len(sample) >= k else 0):
                    inside = np.where(able & (scores <= highs[:, window, None]), scores, LONG.min)
                    lows[:, window] = np.maximum(lows[:, window], np.partition(inside, -k, axis=1)[:, -k])
                wanted = highest(index, own, lows.min(1), highs.max(1)) > -np.inf
                rows, cells = np.nonzero(wanted)
                more = pieces[cells]
                rows, part = np.repeat(rows, more), np.repeat(first[cells] - np.cumsum(more) + more, more) + np.arange(more.sum())
                rows, part = np.divmod(np.unique(rows * parts + part), parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array(labels[rows]), packed(own[rows].astype(kind)),
                     lists(lows[rows]), lists(highs[rows]), pa.array(part.astype(np.int32))],
                    ["id", "label", "v", "lows", "highs", "part"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold the vectors, which come first and by cell, and search them for every question that follows."""
        index, held, block = shared.value[0], [], None
        for whole in batches:
            vectors_here = int(np.searchsorted(whole.column(0).to_numpy(zero_copy_only=False), True))
            if vectors_here:
                some = whole.slice(0, vectors_here)
                held.append((some.column(1).to_numpy(), some.column(2).fill_null(0).to_numpy(), unpacked(some.column(3), kind, width),
                             some.column(4).to_numpy()))
            for start in range(vectors_here, whole.num_rows, QUESTION_ROWS):
                if not held:
                    return
                block = block or tuple(map(np.concatenate, zip(*held)))
                batch = whole.slice(start, QUESTION_ROWS)
                yield solve(index, block, batch.column(1).to_numpy(), batch.column(2).fill_null(0).to_numpy(),
                            unpacked(batch.column(3), kind, width), windows(batch.column(5), LONG.max), windows(batch.column(6), LONG.min))

    def solve(index: Any, block: tuple, ids: np.ndarray, labels: np.ndarray, own: np.ndarray, lows: np.ndarray,
              highs: np.ndarray) -> pa.RecordBatch:
        other_ids, other_labels, others, cells = block
        most = highest(index, own, lows.min(1), highs.max(1))
        present = np.flatnonzero(np.diff(cells, prepend=-1))
        bounds = np.append(present, len(cells))
        found = [np.zeros((3, 0), np.int64)]  # row and window in one number, score, id
        for at in np.argsort(-most[:, cells[present]].max(0)):  # the most promising cell first
            for start in range(bounds[at], bounds[at + 1], BLOCK_ROWS):
                rows = np.flatnonzero(most[:, cells[present[at]]] >= lows.min(1))
                if not len(rows):
                    break
                part = slice(start, min(start + BLOCK_ROWS, bounds[at + 1]))
                scores = products(own[rows], others[part], wide)
                able = fits(labels[rows], ids[rows], other_labels[part], other_ids[part])
                for window in range(lows.shape[1]):
                    row, column = np.nonzero(able & (scores >= lows[rows, window, None]) & (scores <= highs[rows, window, None]))
                    found.append(np.stack([rows[row] * lows.shape[1] + window, scores[row, column], other_ids[part][column]]))
                if sum(piece.shape[1] for piece in found[1:]) > k * lows.size:
                    found = [shorten(np.concatenate(found, axis=1), lows)]
        group, score, other = shorten(np.concatenate(found, axis=1), lows)
        row, window = np.divmod(group, max(1, lows.shape[1]))
        return pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(window.astype(np.int32)), pa.array(other), pa.array(score)],
                                          ["question", "window", "id", "score"])

    def shorten(found: np.ndarray, lows: np.ndarray) -> np.ndarray:
        """Keep the best of each window, and raise its lower bound to the ``k``-th."""
        found = found[:, best(*found, k)]
        last = np.flatnonzero(np.bincount(found[0], minlength=lows.size) == k)
        lows.reshape(-1)[last] = found[1, np.searchsorted(found[0], last, "right") - 1]
        return found

    none = F.lit(None).cast("array<long>")
    order = ["part", "asks", "id", "label", "v", "cell", "lows", "highs"]
    stored = vectors.rows.select("id", "label", "v").mapInArrow(deal, INDEX).select("*", F.lit(False).alias("asks"), none.alias("lows"), none.alias("highs"))
    asked = (questions.select("id", "label", "v", "lows", "highs").mapInArrow(send, f"{QUESTION}, part int")
             .select("*", F.lit(True).alias("asks"), F.lit(0).alias("cell")))
    found = (stored.select(order).unionAll(asked.select(order)).repartitionById(parts, "part").sortWithinPartitions("asks", "cell")
             .select(order[1:]).mapInArrow(answer, "question long, window int, id long, score long"))
    ranked = Window.partitionBy("question", "window").orderBy(F.col("score").desc(), "id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("question", "window", "rank", "id", "score"))


def everything(questions: DataFrame) -> DataFrame:
    """Questions with one window that holds every score."""
    return questions.select("*", F.array(F.lit(int(LONG.min)).cast("long")).alias("lows"), F.array(F.lit(int(LONG.max)).cast("long")).alias("highs"))


def windows(column: pa.Array, missing: int) -> np.ndarray:
    """The bounds of the questions of a batch; ``missing`` fills up questions with fewer windows."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.full((len(column), max(1, lengths.max(initial=0))), missing)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.reshape(-1)))
