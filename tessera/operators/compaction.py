"""Merging the small files of a partitioned table.

Every append leaves at least one file in each partition it touches. A run rewrites the partitions that have more
files than their size asks for into a new folder beside them, compares the numbers of rows, and then points each
partition to its new folder, one catalog change each. Readers see a partition's old files or its new ones, never
both, so a run that stops anywhere has changed nothing or whole partitions, and the next run does the rest. Files
that a partition has left stay in place for whoever owns the table to remove.

The new folder's name tells how many files it got, so later runs leave it alone until something is appended to
it. Nothing may be appended to the table during a run.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tessera.operators.catalog import original_value, partition_columns, quote, with_texts

FILE_BYTES = 128 * 1024 * 1024
#: Partition level above the table's own in the new folder: the number of files that a partition was given.
LEVEL = "compacted_files"


def partition_files(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Records, files and bytes of each partition, and one of its folders. Reads no data columns."""
    names = [F.col(f"`{name}`") for name in columns]
    return (rows.groupBy(*names, "_metadata.file_path", "_metadata.file_size").count()
            .groupBy(*names).agg(F.sum("count").alias("records"), F.count("*").alias("files"), F.sum("file_size").alias("bytes"),
                                 F.min("file_path").alias("low"), F.max("file_path").alias("high")))


def wanted_files(partition: Row, file_bytes: int) -> int:
    """How many files a partition should have; as many as it has if an earlier run made them."""
    made = re.search(rf"^(.*/{LEVEL}=(\d+)/.*)/[^/]*$", partition.low)
    if made and partition.high.startswith(f"{made[1]}/") and partition.files <= int(made[2]):
        return partition.files
    return max(1, -(-partition.bytes // file_bytes))


def literal(value) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def location(spark: SparkSession, name: str) -> str:
    """The folder of a table."""
    return next(row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect() if row.col_name == "Location")


def compact(spark: SparkSession, name: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the partitions of a catalog table into files of about ``file_bytes``; no row changes.

    Returns each partition's values with ``records`` (after the run), ``files_before`` and ``files_after``. One row
    per partition is brought to the driver, which changes the catalog partition by partition.
    """
    columns = partition_columns(spark, name)
    before = partition_files(spark.table(name), columns).collect()
    crowded = [(*row[:len(columns)], wanted_files(row, file_bytes)) for row in before if row.files > wanted_files(row, file_bytes)]
    if crowded:
        folder = f"{location(spark, name)}/_compacted/{uuid.uuid4().hex[:12]}"
        rewrite(spark, spark.table(name), columns, crowded, folder)
        switch(spark, name, columns, {tuple(row[:len(columns)]): row.records for row in before}, folder)
    key = lambda row: tuple(row[:len(columns)])
    after = {key(row): row for row in partition_files(spark.table(name), columns).collect()}
    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in spark.table(name).select(*columns).schema)
    report = spark.createDataFrame([(*key(row), after[key(row)].records, row.files, after[key(row)].files) for row in before],
                                   f"{types}, records long, files_before long, files_after long")
    return with_texts(report, columns, original_value)


def rewrite(spark: SparkSession, rows: DataFrame, columns: list[str], crowded: list[tuple], folder: str) -> None:
    """Write the rows of the crowded partitions below ``folder``, spread over as many files as each should have."""
    types = ", ".join(f"`p{place}` {rows.schema[column].dataType.simpleString()}" for place, column in enumerate(columns))
    plan = F.broadcast(spark.createDataFrame(crowded, f"{types}, {LEVEL} int"))  # one row per partition
    same = [F.col(f"`{column}`").eqNullSafe(F.col(f"p{place}")) for place, column in enumerate(columns)]
    turn = F.pmod(F.xxhash64(*[F.col(f"`{column}`") for column in rows.columns]), F.col(LEVEL))
    (rows.join(plan, same).repartition(sum(row[-1] for row in crowded), *[F.col(f"`{column}`") for column in columns], turn)
     .select(*rows.columns, LEVEL).write.partitionBy(LEVEL, *columns).parquet(folder))


def written_rows(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """What ``rewrite`` has stored of a table."""
    return spark.read.schema(spark.table(name).schema.add(LEVEL, IntegerType())).parquet(folder)


def relocate(spark: SparkSession, name: str, columns: list[str], partition: tuple, place: str) -> None:
    """Point one partition of a table to another folder."""
    values = ", ".join(f"`{column}` = {literal(value)}" for column, value in zip(columns, partition))
    spark.sql(f"ALTER TABLE {quote(name)} PARTITION ({values}) SET LOCATION {literal(place)}")


def switch(spark: SparkSession, name: str, columns: list[str], records: dict[tuple, int], folder: str) -> None:
    """Point the partitions that ``folder`` holds to it, once all of them have their rows."""
    written = partition_files(written_rows(spark, name, folder), columns).collect()
    for row in written:
        if records[tuple(row[:len(columns)])] != row.records:
            raise RuntimeError(f"partition {row[:len(columns)]} of {name} has {records[tuple(row[:len(columns)])]} rows, "
                               f"but {row.records} were written")
    for row in written:
        relocate(spark, name, columns, row[:len(columns)], unquote(row.low.rpartition("/")[0]))
    spark.catalog.refreshTable(name)
