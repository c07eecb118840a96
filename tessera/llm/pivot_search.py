"""Exact top-k search by inner product over an index of pivots and distances.

Every vector is keyed by its nearest pivot and its distance from it, which puts it into a ring around that
pivot. A query expands the rings in the order of the best score that they could hold: by the triangle
inequality a ring's vectors are no nearer than the gap between the query's distance from the pivot and the
ring's, and with their lengths that bounds the inner product. The search stops for a query as soon as its ``k``
best scores so far beat the bound of the next ring. Rings stay in place; a query goes only to the parts of the
index with a ring that could beat the ``k``-th best score of a sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.vector_parts import Vectors, distances, everything, search_parts

RINGS = 8
#: Vectors around a pivot, on average, and the fewest and most pivots.
PIVOT_ROWS, LEAST_PIVOTS, MOST_PIVOTS = 5_000, 16, 1024


def rings_of(index: tuple, vectors: np.ndarray) -> np.ndarray:
    """The ring of each vector: by nearest pivot, then by distance."""
    pivots, borders = index[:2]
    far = distances(vectors, pivots)
    return far.argmin(1) * RINGS + np.searchsorted(borders, far.min(1), "right")


def measure(index: tuple, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each vector's distance from its pivot under the number of its ring, then its length under a number beyond."""
    rings = rings_of(index, vectors)
    yield rings, distances(vectors, index[0]).min(1)
    yield rings + len(index[0]) * RINGS, np.linalg.norm(vectors, axis=1)


def highest_scores(index: tuple, own: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """The highest score that each ring could hold; minus infinity where it is below the query's lower bound."""
    pivots, _, nearest, farthest, longest = index
    own = own.astype(np.float64)
    far = np.repeat(distances(own, pivots), RINGS, axis=1)
    length = np.linalg.norm(own, axis=1)[:, None]
    gap = np.maximum(0, np.maximum(nearest - far, far - farthest) - 1e-6 * (1 + length + longest))
    most = np.minimum((length ** 2 + longest ** 2 - gap ** 2) / 2, length * longest) * (1 + 1e-9) + 1e-6
    return np.where((most >= lows[:, None]) & (longest >= 0), most, -np.inf)


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
           vector: str = "embedding", factor: int = 64) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, its own id excluded.

    Components x become floor(``factor`` * x) first, and scores are exact whole numbers. Returns
    ``query_id``, ``rank`` (from 1), ``id_column`` and ``score``; of equal scores the smaller id comes
    first. A query with fewer other rows gets them all. Rows with a null id, a null vector, or a null or
    non-finite component take no part; shorter vectors count as filled up with zeros. Every row of a repeated id
    can be found, but the id is a query once, with the smallest of its vectors. Other columns are ignored. Raises an
    error if scores could exceed a long.
    """
    rows = Vectors(vectors, is_query, id_column, vector, factor)
    sample = np.unique(rows.sample[2], axis=0) if rows.count else np.zeros((1, rows.width))
    pivots = sample[np.random.default_rng(5).permutation(len(sample))[:min(MOST_PIVOTS, max(LEAST_PIVOTS, rows.count // PIVOT_ROWS))]]
    borders = np.quantile(distances(sample, pivots).min(1), np.arange(1, RINGS) / RINGS)
    rings = len(pivots) * RINGS
    low, high, count = rows.extents(measure, (pivots, borders), 2 * rings)
    low, high = np.where(count, low, 0), np.where(count, high, -1)  # a ring without vectors has no length
    index = (pivots, borders, low[:rings], high[:rings], high[rings:])
    found = search_parts(rows, everything(rows.questions()), count[:rings], rings_of, highest_scores, index, k)
    return found.select(F.col("question").alias("query_id"), "rank", F.col("id").alias(id_column), "score")
