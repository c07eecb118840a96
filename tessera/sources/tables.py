"""Declared schemas of the project's tables and a reader that enforces them.

A declared schema is a promise about the files: a missing column or a column of another type fails the
job before any row is read, instead of surfacing later as NULLs. Extra columns in the files are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.context import table_path


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DRIVER_STATS = _schema(
    ("driver_id", T.LongType()),
    ("event_timestamp", T.TimestampType()),
    ("created", T.TimestampType()),
    ("conv_rate", T.DoubleType()),
    ("avg_daily_trips", T.LongType()),
)

ENTITY_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("event_timestamp", T.TimestampType()),
)

SALES_LEDGER = _schema(
    ("sale_id", T.LongType()),
    ("product_id", T.LongType()),
    ("amount", T.LongType()),
    ("category", T.StringType()),
    ("region", T.StringType()),
    ("priority", T.StringType()),
    ("discount", T.LongType()),
    ("batch_id", T.IntegerType()),
    ("loaded_at", T.TimestampType()),
)

EMPLOYEES = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("age", T.IntegerType()),
    ("salary", T.DoubleType()),
    ("created_at", T.TimestampType()),
)

HOUSING_SAMPLES = _schema(
    ("row_id", T.LongType()),
    ("features", T.ArrayType(T.DoubleType())),
    ("median_house_value", T.DoubleType()),
)

SCORED_HOLDOUT = _schema(
    ("row_id", T.LongType()),
    ("label", T.IntegerType()),
    ("scores", T.ArrayType(T.DoubleType())),
)

TRIALS = _schema(
    ("trial_id", T.LongType()),
    ("experiment", T.StringType()),
    ("lr", T.DoubleType()),
    ("momentum", T.DoubleType()),
    ("status", T.StringType()),
    ("created_at", T.TimestampType()),
)

TRIAL_METRICS = _schema(
    ("trial_id", T.LongType()),
    ("step", T.IntegerType()),
    ("loss", T.DoubleType()),
    ("reported_at", T.TimestampType()),
)

PREDICT_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("received_at", T.TimestampType()),
    ("body", T.StringType()),
)

CALC_REQUESTS = _schema(
    ("run_id", T.LongType()),
    ("a", T.DoubleType()),
    ("b", T.DoubleType()),
    ("c", T.DoubleType()),
    ("submitted_at", T.TimestampType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "driver_stats": DRIVER_STATS,
    "entity_requests": ENTITY_REQUESTS,
    "sales_ledger": SALES_LEDGER,
    "employees": EMPLOYEES,
    "housing_samples": HOUSING_SAMPLES,
    "scored_holdout": SCORED_HOLDOUT,
    "trials": TRIALS,
    "trial_metrics": TRIAL_METRICS,
    "predict_requests": PREDICT_REQUESTS,
    "calc_requests": CALC_REQUESTS,
}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, source: str = "source") -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with the declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read files with a declared schema after checking the files' own schema against it."""
    check_schema(spark.read.format(fmt).load(path).schema, schema, path)
    return spark.read.format(fmt).schema(schema).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table of ``data_dir``; known tables are checked against their declared schema."""
    path = table_path(data_dir, name)
    if name in SCHEMAS:
        return read_declared(spark, path, SCHEMAS[name])
    return spark.read.parquet(path)


def stream_glob(path: str) -> str:
    """A glob that matches exactly one file, so the file stream source can watch a single file."""
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"
