"""Catalog tables: create, insert, create-as-select, partitioned appends and additive schema changes.

Every operator takes a ``provider`` (the table format). The default is ``parquet``; ``iceberg`` or
``delta`` work where their packages are on the session's classpath, and they add atomic commits that
plain Parquet tables do not have.

Parquet tables keep their partition columns last, and added columns land before them, so rows are
always aligned to the table by column name before they are inserted.

The value of a partition column is stored as the name of a folder, which cannot be empty: Spark writes an empty
string like a NULL. Text values that a folder name can't keep are therefore stored with a tilde at the end, and
``scan`` takes it off again. Only values that are empty, or Spark's own name for NULL, or such a value with
tildes, are changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Quote a possibly qualified identifier: ``ns.table`` becomes ```ns`.`table```."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_namespace(spark: SparkSession, location: str, prefix: str = "tessera") -> str:
    """A new namespace whose managed tables live under ``location``; returns its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE NAMESPACE {quote(name)} LOCATION '{location}'")
    return name


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")


def create_table(spark: SparkSession, name: str, schema: T.StructType, provider: str = "parquet",
                 partition_by: tuple[str, ...] = ()) -> None:
    """Create an empty typed table."""
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {quote(name)} ({ddl_columns(schema)}) USING {provider}{parts}")


NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def folder_value(value: Column) -> Column:
    """A text as it is stored in a partition column."""
    return F.when(value.rlike(rf"^({NULL_FOLDER})?~*\z"), F.concat(value, F.lit("~"))).otherwise(value)


def original_value(value: Column) -> Column:
    """The text that ``folder_value`` got."""
    return F.when(value.rlike(rf"^({NULL_FOLDER})?~+\z"), F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(value)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    names = [row.col_name for row in spark.sql(f"DESCRIBE TABLE {quote(name)}").collect()]
    return names[names.index("# col_name") + 1:] if "# col_name" in names else []


def with_texts(rows: DataFrame, columns: tuple[str, ...] | list[str], change: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with the text columns among ``columns`` changed."""
    texts = {name: change(F.col(f"`{name}`")) for name in columns if isinstance(rows.schema[name].dataType, T.StringType)}
    return rows.withColumns(texts) if texts else rows


def scan(spark: SparkSession, name: str, **equal: str) -> DataFrame:
    """The rows of a table with partition values as they were written.

    ``equal`` asks for one value of text columns; for partition columns, only their partition is read.
    """
    rows, partitions = spark.table(name), partition_columns(spark, name)
    for column, value in equal.items():
        if column in partitions:
            value = spark.range(1).select(folder_value(F.lit(value))).first()[0]
        rows = rows.where(F.col(f"`{column}`") == F.lit(value))
    return with_texts(rows, partitions, original_value)


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return spark.table(name).columns


def insert(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows, matched to the table's columns by name (missing columns are an error)."""
    rows = with_texts(rows, partition_columns(spark, name), folder_value)
    rows.select(*[F.col(f"`{c}`") for c in table_columns(spark, name)]).write.insertInto(name)


def insert_stamped(spark: SparkSession, name: str, rows: DataFrame, column: str = "created_at") -> None:
    """Append rows stamped with the statement's load time in ``column``: ``current_timestamp()`` is
    fixed once per query, so every row of one statement carries the same instant."""
    insert(spark, name, rows.withColumn(column, F.current_timestamp()))


def create_as_select(spark: SparkSession, name: str, query: DataFrame, provider: str = "parquet",
                     partition_by: tuple[str, ...] = ()) -> None:
    """``CREATE TABLE name USING provider AS SELECT ...`` from a DataFrame's plan."""
    writer = with_texts(query, partition_by, folder_value).write.format(provider)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


class SchemaChange(ValueError):
    """A batch changes the type of an existing column."""


def widen_for(spark: SparkSession, name: str, batch_schema: T.StructType) -> list[str]:
    """Add the batch's new columns to the table; reject changed types. Returns the added names."""
    current = {f.name: f.dataType for f in spark.table(name).schema.fields}
    changed = [f"{f.name}: {current[f.name].simpleString()} -> {f.dataType.simpleString()}"
               for f in batch_schema.fields if f.name in current and current[f.name] != f.dataType]
    if changed:
        raise SchemaChange(f"table {name} rejects type changes: " + "; ".join(changed))
    added = [f for f in batch_schema.fields if f.name not in current]
    if added:
        spark.sql(f"ALTER TABLE {quote(name)} ADD COLUMNS ({ddl_columns(T.StructType(added))})")
    return [f.name for f in added]


def aligned(batch: DataFrame, target: T.StructType) -> DataFrame:
    """The batch with the columns of ``target``; those that it lacks are NULL."""
    return batch.select(*[F.col(f"`{f.name}`") if f.name in batch.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in target.fields])


def evolve_append(spark: SparkSession, name: str, batch: DataFrame) -> None:
    """Append a batch that may carry new columns: add them first (old rows read NULL), fill the
    table's columns the batch lacks with NULL, and align by name."""
    widen_for(spark, name, batch.schema)
    insert(spark, name, aligned(batch, spark.table(name).schema))


def describe(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    """Column names and types, in table order."""
    return [(c.name, c.dataType) for c in spark.catalog.listColumns(name)]


def namespaces(spark: SparkSession) -> list[str]:
    return [row[0] for row in spark.sql("SHOW NAMESPACES").collect()]


def tables_in(spark: SparkSession, namespace: str) -> list[str]:
    return [row["tableName"] for row in spark.sql(f"SHOW TABLES IN {quote(namespace)}").collect()]


def properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()}
