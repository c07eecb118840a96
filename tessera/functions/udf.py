"""Typed user steps: a NumPy function of whole columns turned into an Arrow-batched pandas UDF.

The function receives one NumPy array per input for each Arrow batch (never one row at a time) and
returns either one array or a dict of named arrays, which become the fields of a struct column.
``table_step`` applies a function from a pandas frame to a pandas frame to every partition, for steps
that map whole tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf


def typed_step(fn: Callable, inputs: tuple[str, ...], outputs: str | dict[str, str]):
    """A pandas UDF calling ``fn(*arrays)``; ``outputs`` is a type name or ``{name: type}``."""
    if isinstance(outputs, str):
        @pandas_udf(outputs)
        def single(*cols: pd.Series) -> pd.Series:
            return pd.Series(fn(*[c.to_numpy(dtype="float64", na_value=float("nan")) for c in cols]))
        return single

    names = list(outputs)
    ddl = ", ".join(f"{n} {t}" for n, t in outputs.items())

    @pandas_udf(ddl)
    def several(*cols: pd.Series) -> pd.DataFrame:
        result = fn(*[c.to_numpy(dtype="float64", na_value=float("nan")) for c in cols])
        return pd.DataFrame({n: result[n] for n in names})
    return several


def table_step(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of every partition; ``schema`` describes its output."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)
