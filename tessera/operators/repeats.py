"""Removing rows that were delivered more than once from a partitioned table.

Only partitions that hold a repeated key are read whole and written anew, into a folder beside the table's own. Then
each partition that has lost rows is pointed to its new folder, one catalog change each. Which copy of a row stays
depends on the copies alone, and that one is never removed: a run that stops anywhere leaves every key in the table,
and the next run removes the other copies that are left. Nothing may be appended to the table during a run.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_, or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.catalog import original_value, partition_columns, with_texts
from tessera.operators.compaction import FILE_BYTES, location, partition_files, relocate, rewrite, written_rows


def repeated_partitions(rows: DataFrame, key: str, columns: list[str]) -> list[tuple]:
    """The partitions that hold any copy of a key that occurs more than once. Reads the key alone."""
    repeated = rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    return [tuple(row) for row in rows.join(repeated, key, "left_semi").select(*columns).distinct().collect()]


def one_of_each(rows: DataFrame, key: str) -> DataFrame:
    """The smallest row of each key, comparing column by column; rows without a key all stay."""
    first = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*rows.columns)).alias("row")).select("row.*")
    return first.unionByName(rows.where(F.col(key).isNull()))


def remove_repeats(spark: SparkSession, name: str, key: str, measure: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Keep one row of each ``key`` in a partitioned catalog table, wherever its copies are.

    Returns each changed partition's values with ``removed_rows`` and ``removed_total``, the sum of ``measure`` over
    them. One row per partition is brought to the driver, which changes the catalog partition by partition.
    """
    table, columns = spark.table(name), partition_columns(spark, name)
    width, removed = len(columns), []
    totals = lambda rows: {tuple(row[:width]): (row.records, row.total or 0) for row in
                           rows.groupBy(*columns).agg(F.count("*").alias("records"), F.sum(measure).alias("total")).collect()}
    touched = repeated_partitions(table, key, columns)
    if touched:
        rows = table.where(reduce(or_, [reduce(and_, [F.col(column).eqNullSafe(F.lit(value)) for column, value in zip(columns, values)])
                                        for values in touched]))
        sizes = [(*row[:width], max(1, -(-row.bytes // file_bytes))) for row in partition_files(rows, columns).collect()]
        folder = f"{location(spark, name)}/_repaired/{uuid.uuid4().hex[:12]}"
        rewrite(spark, one_of_each(rows, key), columns, sizes, folder)
        written = written_rows(spark, name, folder)
        before, after = totals(rows), totals(written)
        expected = rows.agg(F.count_distinct(key) + F.count_if(F.col(key).isNull())).first()[0]
        if sum(records for records, _ in after.values()) != expected:
            raise RuntimeError(f"{expected} rows of {name} should stay, but {sum(records for records, _ in after.values())} were written")
        places = {tuple(row[:width]): unquote(row.low.rpartition("/")[0]) for row in partition_files(written, columns).collect()}
        for values, (records, total) in before.items():
            left, left_total = after.get(values, (0, 0))
            if left == records:
                continue
            if values not in places:  # every row has its copy that stays in another partition
                places[values] = f"{folder}/emptied-{len(removed)}"
                spark.createDataFrame([], table.drop(*columns).schema).write.parquet(places[values])
            relocate(spark, name, columns, values, places[values])
            removed.append((*values, records - left, total - left_total))
        spark.catalog.refreshTable(name)
    total_type = table.agg(F.sum(measure).alias("total")).schema["total"].dataType
    schema = T.StructType([table.schema[column] for column in columns]).add("removed_rows", T.LongType()).add("removed_total", total_type)
    return with_texts(spark.createDataFrame(removed, schema), columns, original_value)
