"""Dense row numbers without a global sort or a single-partition window.

Each row's position inside its partition comes from ``monotonically_increasing_id`` (the partition
index sits in its upper bits); a small table of per-partition row counts, one row per partition,
gives each partition's offset. The numbers are dense, 0 to n - 1, each used once. The rows are written
to the shared work folder with their partition and position first: counting and numbering then see the
same partitions, also after a sort, whose bounds may differ from one run to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.context import work_dir

_SHIFT = 1 << 33


def with_row_numbers(df: DataFrame, name: str = "id") -> DataFrame:
    """``df`` with a dense 0-based row number, in partition order."""
    tagged = df.select("*", F.spark_partition_id().alias("_part"),
                       F.monotonically_increasing_id().alias("_mono"))
    folder = work_dir(df.sparkSession, "row_numbers")
    tagged.write.parquet(folder)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(folder)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    # one row per partition: bounded by the partition count, safe to broadcast
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = F.col("_mono") - F.col("_part").cast("bigint") * F.lit(_SHIFT)
    return numbered.withColumn(name, F.col("_offset") + position).drop("_part", "_mono", "_offset")
