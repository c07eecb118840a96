"""Keyed uniforms: reproducible random numbers that depend only on a seed and a row key.

``u = first 8 hex digits of md5(seed ':' key) / 2^32`` lies in [0, 1). It does not depend on
partitioning, row order or the number of tasks, so a retried task or a re-run job draws the same
values, and any SQL engine with ``md5`` can recompute it. Use a different seed string per column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def keyed_uniform(seed: str, key: Column | str) -> Column:
    """A uniform double in [0, 1) fixed by ``seed`` and the key's decimal text."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_TO_32)


def keyed_uniform_sql(seed: str, key_sql: str) -> str:
    """The same uniform as DuckDB SQL text, for checking results outside Spark."""
    return f"(('0x' || substr(md5(concat('{seed}:', CAST({key_sql} AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0)"


def uniform_between(seed: str, key: Column | str, low: float, high: float) -> Column:
    """A keyed uniform scaled to [low, high)."""
    return F.lit(low) + keyed_uniform(seed, key) * F.lit(high - low)


def keyed_normal(seed: str, key: Column | str) -> Column:
    """A standard normal draw from two keyed uniforms (Box-Muller)."""
    u1 = F.lit(1.0) - keyed_uniform(f"{seed}/u1", key)
    u2 = keyed_uniform(f"{seed}/u2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
