"""Array-valued columns: class scores, feature vectors and label thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_argmax(scores: Column | str) -> Column:
    """Zero-based position of the first largest element; NaN is above every number and NULL
    elements are skipped. An empty or NULL array gives NULL."""
    a = _col(scores)
    return (F.array_position(a, F.array_max(a)) - F.lit(1)).cast("int")


def cap_slot(features: Column | str, slot: int, cap: float) -> Column:
    """Copy of the array with element ``slot`` clipped to at most ``cap``.

    Only values strictly above the cap change; NaN and NULL elements stay as they are (a plain
    ``least`` would turn both into the cap), and shorter arrays are returned unchanged.
    """
    return F.transform(_col(features), lambda x, i: F.when(
        (i == F.lit(slot)) & (x > F.lit(cap)) & ~F.isnan(x), F.lit(float(cap))).otherwise(x))


def binarize(value: Column | str, threshold: float) -> Column:
    """1 where the value is strictly above the threshold, 0 at or below it or NaN, NULL if NULL."""
    v = _col(value)
    return (F.when(v.isNull(), F.lit(None).cast("int"))
            .when(F.isnan(v), F.lit(0))
            .otherwise((v > F.lit(threshold)).cast("int")))


def is_complete_vector(features: Column | str, width: int) -> Column:
    """True for a non-NULL array of exactly ``width`` elements, none NULL or NaN."""
    a = _col(features)
    return (a.isNotNull() & (F.size(a) == F.lit(width))
            & F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x)))


def slot(features: Column | str, index: int) -> Column:
    """Element ``index`` (zero-based), NULL when the array is shorter."""
    return F.get(_col(features), F.lit(index))
