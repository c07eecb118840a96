"""How far two samples of a number are apart, from mergeable summaries.

The distance is the greatest difference between the two shares of values up to some number (the two-sample
Kolmogorov-Smirnov distance). Each sample is summarised by ``POINTS`` evenly spaced quantiles. The share of
values up to a number ``v`` then is the share of quantiles up to ``v``, short by less than ``1 / POINTS``, plus or
minus the rank error of the quantiles, ``1 / ACCURACY``. As both shares are short in the same direction, their
difference is off by at most ``1 / POINTS + 2 / ACCURACY``, here 0.0027. Summaries are built where the rows are and
merged, so no task sorts or holds the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINTS, ACCURACY = 400, 10_000


def summaries(rows: DataFrame, columns: list[tuple[int, Column]], label: str) -> DataFrame:
    """One row per labelled column with its number of values and their quantiles (NULL without values)."""
    shares = [(place + 1) / POINTS for place in range(POINTS)]
    one = rows.agg(*[F.count(value).alias(f"n{place}") for place, (_, value) in enumerate(columns)],
                   *[F.percentile_approx(value, shares, ACCURACY).alias(f"q{place}") for place, (_, value) in enumerate(columns)])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias(label), F.col(f"n{place}").alias("values"), F.col(f"q{place}").alias("quantiles"))
        for place, (name, _) in enumerate(columns)])))


def distance(some: Column, others: Column) -> Column:
    """The distance of two samples given by their quantiles; NULL if one has none."""
    share = lambda quantiles, value: F.size(F.filter(quantiles, lambda quantile: quantile <= value)) / POINTS
    return F.array_max(F.transform(F.concat(some, others), lambda value: F.abs(share(some, value) - share(others, value))))
