"""Streaming feature jobs: validation into usable and quarantined outputs, and an online table kept
current from the feature source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.context import table_path, work_dir
from tessera.operators.online import OnlineStore, unpack_top
from tessera.plans.features import DRIVER_VIEW, ONLINE_COLUMNS, validate_driver_stats
from tessera.sources.tables import DRIVER_STATS, stream_glob
from tessera.streaming.common import overwrite_epoch, parquet_stream, read_epochs, run_available, state_partitions


def start_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None):
    """Validate feature rows as they arrive: ``out/outcome=usable`` and ``out/outcome=quarantined``
    receive each micro-batch once, in partitions of its epoch."""
    labelled = validate_driver_stats(parquet_stream(spark, source, DRIVER_STATS, max_files_per_trigger))
    labelled = labelled.withColumn("outcome", F.when(F.col("reason").isNull(), "usable").otherwise("quarantined"))
    return (labelled.writeStream.foreachBatch(lambda b, e: overwrite_epoch(b, out, e, ("outcome",)))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, out, StructType([*DRIVER_STATS.fields, StructField("reason", StringType())])).select(
        *ONLINE_COLUMNS, "reason")


def stream_feature_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature source read as a stream and split into usable and quarantined outputs."""
    base = work_dir(spark, "stream_quarantine")
    run_available(start_quarantine(spark, stream_glob(table_path(data_dir, "driver_stats")),
                                   f"{base}/out", f"{base}/checkpoint"))
    return read_quarantine(spark, f"{base}/out")


def start_online(spark: SparkSession, source: str, store: OnlineStore, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    """Keep ``store`` current: a stateful aggregate holds each key's highest-ranked row (one state
    row per key), and every micro-batch upserts the keys it changed. Re-applying a micro-batch
    after a restart appends rows that never outrank the stored ones, so nothing changes."""
    view = store.view
    rows = view.usable(parquet_stream(spark, source, DRIVER_STATS, max_files_per_trigger))
    top = rows.groupBy(view.key).agg(F.max(view.rank()).alias("_top"))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        (unpack_top(batch, view).withColumn("materialized_to", F.lit(None).cast("timestamp"))
         .write.mode("append").parquet(store.rows_path))

    with state_partitions(spark):
        return (top.writeStream.outputMode("update").foreachBatch(upsert)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The online table kept current from the feature source read as a stream."""
    base = work_dir(spark, "stream_online")
    store = OnlineStore(spark, f"{base}/store", DRIVER_VIEW)
    run_available(start_online(spark, stream_glob(table_path(data_dir, "driver_stats")), store, f"{base}/checkpoint"))
    return store.table().select(*ONLINE_COLUMNS)
