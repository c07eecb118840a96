"""Hard negatives: for each anchor and each row most like it of its own label, the closest rows of other labels.

The index is a multiway tree. A node has several split points, and every vector goes to the child of the
nearest. For each child, the node stores the range of distances between its vectors and every split point of
its siblings. The scores that a search wants, a window of inner products, put the wanted vectors into an annulus
around the anchor; by the triangle inequality that gives a range of distances from each split point, and a
child whose stored range does not meet it is left out with all below it. Leaves are searched exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.context import work_dir
from tessera.llm.vector_parts import LONG, Vectors, distances, everything, search_parts

FAN_OUT = 8
#: Vectors of a leaf, on average; beyond what the sample can split, leaves grow with the table.
LEAF_ROWS = 2000


def split_points(vectors: np.ndarray) -> np.ndarray:
    """Up to ``FAN_OUT`` different rows out of three times as many, each the farthest from those before it."""
    vectors, chosen = vectors[:3 * FAN_OUT], [0]
    near = distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < FAN_OUT and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


def grow(sample: np.ndarray, count: int) -> tuple[list[np.ndarray], list[list[int]], int]:
    """The split points of every node, its children (leaves as negative numbers) and the number of leaves."""
    points, children, leaves, waiting = [], [], 0, [(sample, None)]
    while waiting:
        own, place = waiting.pop()
        wanted = len(own) * count > LEAF_ROWS * len(sample) and len(own) > 2 * FAN_OUT
        splits = split_points(own) if wanted or place is None else own[:1]
        if place and len(splits) < 2:
            leaves += 1
            children[place[0]][place[1]] = -leaves
            continue
        if place:
            children[place[0]][place[1]] = len(points)
        nearest = distances(own, splits).argmin(1)
        waiting += [(own[nearest == child], (len(points), child)) for child in range(len(splits))]
        points.append(splits)
        children.append([0] * len(splits))
    return points, children, leaves


def descend(tree: tuple, vectors: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Send vectors down the tree: node, child, the rows that go there and their distances from all split points."""
    points, children = tree[:2]
    waiting = [(0, np.arange(len(vectors)))]
    while waiting:
        node, rows = waiting.pop()
        far = distances(vectors[rows], points[node])
        nearest = far.argmin(1)
        for place, child in enumerate(children[node]):
            here = np.flatnonzero(nearest == place)
            if len(here):
                yield node, place, rows[here], far[here]
                if child >= 0:
                    waiting.append((child, rows[here]))


def leaves_of(tree: tuple, vectors: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(vectors), np.int64)
    for node, place, rows, _ in descend(tree, vectors):
        leaves[rows] = -tree[1][node][place] - 1  # below the last node this stays
    return leaves


def measure(tree: tuple, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and values of the ranges of all children: distances from the split points, then lengths."""
    lengths = np.linalg.norm(vectors, axis=1)
    for node, place, rows, far in descend(tree, vectors):
        key = (node * FAN_OUT + place) * (FAN_OUT + 1)
        yield np.broadcast_to(key + np.arange(far.shape[1]), far.shape).reshape(-1), far.reshape(-1)
        yield np.full(len(rows), key + FAN_OUT), lengths[rows]


def highest_scores(tree: tuple, own: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Infinity for leaves that may hold a score from low to high, minus infinity for the others."""
    points, children, leaves, nearest, farthest = tree
    most = np.full((len(own), leaves), -np.inf)
    own = own.astype(np.float64)
    squares = (own ** 2).sum(1)
    lows, highs = np.where(lows == LONG.min, -np.inf, lows), np.where(highs == LONG.max, np.inf, highs)
    waiting = [(0, np.flatnonzero(lows <= highs))]
    while waiting:
        node, rows = waiting.pop()
        size = len(points[node])
        shortest, longest = nearest[node, :size, FAN_OUT], farthest[node, :size, FAN_OUT]
        # |own - other|^2 = |own|^2 + |other|^2 - 2 * score
        low = squares[rows, None] + shortest ** 2 - 2 * highs[rows, None]
        high = squares[rows, None] + longest ** 2 - 2 * lows[rows, None]
        slack = 1e-6 * (1 + np.sqrt(squares[rows, None]) + longest)
        inner, outer = np.sqrt(np.maximum(low, 0)) - slack, np.sqrt(np.maximum(high, 0)) + slack
        far = distances(own[rows], points[node])[:, None, :]
        able = ((np.maximum(far - outer[:, :, None], inner[:, :, None] - far) <= farthest[node, :size, :size])
                & (far + outer[:, :, None] >= nearest[node, :size, :size])).all(2)
        for place, child in enumerate(children[node]):
            if child >= 0:
                waiting.append((child, rows[able[:, place]]))
            else:
                most[rows[able[:, place]], -child - 1] = np.inf
    return most


def hard_negatives(table: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80, factor: int = 256) -> DataFrame:
    """The ``negatives`` best rows of other labels for each anchor and each of its ``positives``.

    Components x become floor(``factor`` * x), and a row's score is its inner product with the anchor; of equal
    scores the smaller id comes first. The positives of an anchor are the first other rows of its label, all of
    them if there are fewer; a negative scores at most as high as the positive and at least ``percent`` percent of
    that (so a positive with a negative score has none). Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component take no part; shorter vectors
    count as filled up with zeros. Every row of a repeated id can be found, but the id is an anchor once, with the
    smallest of its labels and vectors. An empty table gives no rows. Raises an error if scores could exceed a long.
    """
    vectors = Vectors(table, is_anchor, id_column, vector, factor, label)
    points, children, leaves = grow(vectors.sample[2], vectors.count) if vectors.count else ([np.zeros((1, 1))], [[-1]], 1)
    extents = vectors.extents(measure, (points, children), len(points) * FAN_OUT * (FAN_OUT + 1))
    low, high, count = (values.reshape(len(points), FAN_OUT, FAN_OUT + 1) for values in extents)
    leaf_rows = np.zeros(leaves, np.int64)
    for node, below in enumerate(children):
        for place, child in enumerate(below):
            if child < 0:
                leaf_rows[-child - 1] = count[node, place, FAN_OUT]
    tree, anchors = (points, children, leaves, low, high), vectors.questions()

    folder = work_dir(table.sparkSession, "hard-negatives")
    search_parts(vectors, everything(anchors), leaf_rows, leaves_of, highest_scores, tree, positives,
                 same_label=True).write.parquet(folder)
    alike = (table.sparkSession.read.parquet(folder).withColumn("low", F.expr(
        f"if(score < 0, {LONG.max}, score div 100 * {percent} + (score % 100 * {percent} + 99) div 100)")))
    targets = (alike.groupBy("question").agg(F.sort_array(F.collect_list(F.struct("rank", "low", "score"))).alias("targets"))
               .select(F.col("question").alias("id"), F.col("targets.low").alias("lows"), F.col("targets.score").alias("highs")))
    found = search_parts(vectors, anchors.join(targets, "id"), leaf_rows, leaves_of, highest_scores, tree, negatives, same_label=False)
    pairs = alike.select("question", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (found.join(pairs, ["question", "window"])
            .select(F.col("question").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
