"""Sales batches appended from a stream into the category-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import table_path, work_dir
from tessera.operators.catalog import aligned, create_namespace, create_table, evolve_append, quote, scan, widen_for
from tessera.plans.sales import TABLE_COLUMNS, commit_rows, plan_commits
from tessera.sources.tables import SALES_LEDGER, stream_glob
from tessera.streaming.common import parquet_stream, run_available

def missing_rows(spark: SparkSession, table: str, rows: DataFrame, ids: list[int]) -> DataFrame:
    """The rows of these batches that the table lacks, repeats counted.

    A stop may leave files of an unfinished append in partitions that the catalog does not know yet, so these
    are added to it first. Statistics on ``batch_id`` keep the scan to the files that can hold the batches.
    """
    spark.sql(f"ALTER TABLE {quote(table)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    widen_for(spark, table, rows.schema)
    rows = aligned(rows, scan(spark, table).schema)
    return rows.exceptAll(scan(spark, table).where(F.col("batch_id").isin(ids)))


def apply_epoch(spark: SparkSession, batch: DataFrame, table: str, provider: str = "parquet", replay: bool = False) -> None:
    """Append the sales batches of a micro-batch, in order, with the narrow and wide rule of the batch load.

    With ``replay``, any part of the micro-batch may be in the table already: only what is missing is appended.
    """
    for wide, ids in plan_commits(batch):
        rows = commit_rows(batch, wide, ids)
        if not spark.catalog.tableExists(table):
            create_table(spark, table, rows.schema, provider, ("category",))
        if replay:
            rows = missing_rows(spark, table, rows, ids)
        evolve_append(spark, table, rows)
        # the rows of a micro-batch are written through the stream's own copy of the session, so
        # this session's cached listing of the table is refreshed here
        spark.catalog.refreshTable(table)


def start_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, provider: str = "parquet"):
    """Append each micro-batch's sales batches to ``table``, every input row exactly once.

    The stream records a finished micro-batch before it begins the next, so only the first one after a start
    can be a repetition of one that a stop cut off. That one is compared with the table, whose rows name their
    sales batch; all later ones are plain appends. A batch must arrive whole, in one file or micro-batch.
    """
    first = True

    def sink(batch: DataFrame, epoch_id: int) -> None:
        nonlocal first
        batch.persist()
        try:
            if not batch.isEmpty():
                apply_epoch(spark, batch, table, provider, replay=first)
            first = False
        finally:
            batch.unpersist()

    rows = parquet_stream(spark, source, SALES_LEDGER, max_files_per_trigger)
    return (rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales ledger read as a stream into the category-partitioned table."""
    base = work_dir(spark, "stream_sales")
    table = f"{create_namespace(spark, f'{base}/tables')}.sales"
    run_available(start_ingest(spark, stream_glob(table_path(data_dir, "sales_ledger")), table, f"{base}/checkpoint"))
    spark.catalog.refreshTable(table)
    return scan(spark, table).select(*TABLE_COLUMNS)
