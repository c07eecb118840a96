"""Sales jobs over ``sales_ledger`` (daily load batches) and the shared order lines.

Reports group the ledger as delivered: repeated deliveries count each time, and category and region
values are compared exactly as stored, NULL being a group of its own. The partitioned table is built
by loading the batches in order into a category-partitioned catalog table that gains the wide
columns when the first wide batch arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.context import work_dir
from tessera.operators.catalog import create_as_select, create_namespace, evolve_append, scan
from tessera.operators.compaction import compact
from tessera.operators.repeats import remove_repeats
from tessera.sources.tables import read_table

NARROW_COLUMNS = ["sale_id", "product_id", "amount", "category", "region", "batch_id", "loaded_at"]
TABLE_COLUMNS = ["sale_id", "product_id", "amount", "category", "region", "priority", "discount",
                 "batch_id", "loaded_at"]
HIGH_VALUE_THRESHOLD = 300
TOP_K = 20
PARTITION_PROBE = "Electronics"
MONEY = "decimal(38,10)"


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_ledger")


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, average, largest sale and row count per category, largest total first."""
    return (sales_ledger(spark, data_dir).groupBy("category")
            .agg(F.sum("amount").alias("total_sales"), F.avg("amount").alias("avg_sales"),
                 F.max("amount").alias("max_sale"), F.count(F.lit(1)).alias("product_count"))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first()))


CATEGORY_REPORT_SQL = """
SELECT category, CAST(SUM(amount) AS BIGINT) AS total_sales, AVG(amount) AS avg_sales,
       MAX(amount) AS max_sale, COUNT(*) AS product_count
FROM sales_ledger GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST
"""


def region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and transactions per region, largest revenue first."""
    return (sales_ledger(spark, data_dir).groupBy("region")
            .agg(F.sum("amount").alias("total_revenue"), F.count(F.lit(1)).alias("transactions"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("region").asc_nulls_first()))


REGION_REPORT_SQL = """
SELECT region, CAST(SUM(amount) AS BIGINT) AS total_revenue, COUNT(*) AS transactions
FROM sales_ledger GROUP BY region
ORDER BY total_revenue DESC NULLS LAST, region NULLS FIRST
"""


def cross_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue for every observed (category, region) pair, without subtotals."""
    return (sales_ledger(spark, data_dir).groupBy("category", "region")
            .agg(F.sum("amount").alias("revenue"))
            .orderBy(F.col("category").asc_nulls_first(), F.col("region").asc_nulls_first()))


CROSS_REPORT_SQL = """
SELECT category, region, CAST(SUM(amount) AS BIGINT) AS revenue
FROM sales_ledger GROUP BY category, region
ORDER BY category NULLS FIRST, region NULLS FIRST
"""


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load batch, in batch order."""
    return (sales_ledger(spark, data_dir).groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("batch_id"))


BATCH_ROW_COUNTS_SQL = """
SELECT batch_id, COUNT(*) AS rows FROM sales_ledger GROUP BY batch_id ORDER BY batch_id
"""


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct (category, region) pairs; NULL counts as a value.

    ``count(DISTINCT a, b)`` would skip pairs holding a NULL, so the pairs are made distinct first.
    """
    return (sales_ledger(spark, data_dir).select("category", "region").distinct()
            .agg(F.count(F.lit(1)).alias("pairs")))


DISTINCT_PAIRS_SQL = """
SELECT COUNT(*) AS pairs FROM (SELECT DISTINCT category, region FROM sales_ledger)
"""


def high_value_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales strictly above the threshold; the predicate is pushed into the Parquet scan."""
    return (sales_ledger(spark, data_dir).where(F.col("amount") > F.lit(HIGH_VALUE_THRESHOLD))
            .select("sale_id", "product_id", "amount", "category", "region", "batch_id"))


HIGH_VALUE_SALES_SQL = """
SELECT sale_id, product_id, amount, category, region, batch_id FROM sales_ledger WHERE amount > 300
"""


def top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest sales by amount (ties by sale id), ranked 1 to 20.

    Sort-and-limit plans as a per-partition top-k merged on one task, so only k rows per partition
    move; the rank is numbered over those k rows.
    """
    order = [F.col("amount").desc(), F.col("sale_id").asc()]
    top = (sales_ledger(spark, data_dir).where(F.col("amount").isNotNull())
           .select("sale_id", "product_id", "amount", "category", "region")
           .orderBy(*order).limit(TOP_K))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "sale_id", "product_id", "amount", "category", "region")


TOP_SALES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, sale_id) AS INTEGER) AS rank,
       sale_id, product_id, amount, category, region
FROM sales_ledger WHERE amount IS NOT NULL
ORDER BY amount DESC, sale_id LIMIT 20
"""


def approx_category_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the amount per category.

    ``percentile_approx`` keeps a mergeable summary per group, so each mapper summarises its rows
    and only summaries are shuffled; its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.9], 10_000)
    return (sales_ledger(spark, data_dir).groupBy("category")
            .agg(F.count("amount").alias("n"), q.alias("_q"))
            .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def star_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and transactions per part type and supplier region over the order lines.

    Order lines are first reduced to one row per (part, supplier) with a map-side combined
    aggregate, so the joins see the distinct pairs rather than every line. The region side
    (supplier, nation, region) is joined first; nation and region have a fixed size and are
    broadcast, while part and supplier grow with the data and are left to the planner, which
    broadcasts them only when their measured size is under the broadcast threshold.
    """
    # money is summed exactly as decimals and converted to double once, so the total does not
    # depend on the order in which partitions add up; NaN and infinity are summed apart
    price = F.col("l_extendedprice")
    finite = F.abs(price.cast("double")) < F.lit(float("inf"))
    lines = (read_table(spark, data_dir, "lineitem")
             .groupBy("l_partkey", "l_suppkey")
             .agg(F.sum(F.when(finite, price).cast(MONEY)).alias("revenue"),
                  F.sum(F.when(~finite, price.cast("double"))).alias("not_finite"),
                  F.count(F.lit(1)).alias("transactions")))
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_type")
    nation = read_table(spark, data_dir, "nation").select("n_nationkey", "n_regionkey")
    region = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    supplier_region = (read_table(spark, data_dir, "supplier").select("s_suppkey", "s_nationkey")
                       .join(F.broadcast(nation), F.col("s_nationkey") == F.col("n_nationkey"))
                       .join(F.broadcast(region), F.col("n_regionkey") == F.col("r_regionkey"))
                       .select("s_suppkey", "r_name"))
    joined = (lines.join(part, F.col("l_partkey") == F.col("p_partkey"))
              .join(supplier_region, F.col("l_suppkey") == F.col("s_suppkey")))
    return (joined.groupBy(F.col("p_type").alias("category"), F.col("r_name").alias("region"))
            .agg(F.coalesce(F.sum("not_finite"), F.sum("revenue").cast("double")).alias("revenue"),
                 F.sum("transactions").alias("transactions")))


STAR_SALES_REPORT_SQL = """
SELECT p.p_type AS category, r.r_name AS region,
       COALESCE(SUM(CASE WHEN NOT isfinite(CAST(l.l_extendedprice AS DOUBLE)) THEN l.l_extendedprice END),
                CAST(SUM(CAST(CASE WHEN isfinite(CAST(l.l_extendedprice AS DOUBLE)) THEN l.l_extendedprice END
                              AS DECIMAL(38, 10))) AS DOUBLE)) AS revenue,
       COUNT(*) AS transactions
FROM lineitem l
JOIN part p ON l.l_partkey = p.p_partkey
JOIN supplier s ON l.l_suppkey = s.s_suppkey
JOIN nation n ON s.s_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY p.p_type, r.r_name
"""


def batch_shapes(ledger: DataFrame) -> list[tuple[int, bool]]:
    """``(batch_id, wide)`` per batch in ascending order; a batch is wide if any row carries a
    priority or a discount. One row per batch reaches the driver."""
    wide = F.max((F.col("priority").isNotNull() | F.col("discount").isNotNull()).cast("int"))
    rows = ledger.groupBy("batch_id").agg(wide.alias("wide")).orderBy("batch_id").collect()
    return [(r["batch_id"], bool(r["wide"])) for r in rows]


def plan_commits(ledger: DataFrame, group_runs: bool = True) -> list[tuple[bool, list[int]]]:
    """The commits that load the ledger's batches in ascending order: ``(wide, batch ids)`` each.

    The first batch is a commit of its own (it creates the table). With ``group_runs`` a run of
    consecutive later batches of the same shape shares one commit.
    """
    commits: list[tuple[bool, list[int]]] = []
    for batch_id, wide in batch_shapes(ledger):
        if group_runs and len(commits) > 1 and commits[-1][0] == wide:
            commits[-1][1].append(batch_id)
        else:
            commits.append((wide, [batch_id]))
    return commits


def commit_rows(ledger: DataFrame, wide: bool, ids: list[int]) -> DataFrame:
    return ledger.where(F.col("batch_id").isin(ids)).select(*(TABLE_COLUMNS if wide else NARROW_COLUMNS))


def apply_commit(spark: SparkSession, ledger: DataFrame, table: str, wide: bool, ids: list[int],
                 provider: str = "parquet") -> None:
    """Write the rows of the given batches: create the category-partitioned table if it does not
    exist yet, else append, adding the wide columns first when a wide batch meets a narrow table."""
    rows = commit_rows(ledger, wide, ids)
    if spark.catalog.tableExists(table):
        evolve_append(spark, table, rows)
    else:
        create_as_select(spark, table, rows, provider, partition_by=("category",))


def load_batches(spark: SparkSession, ledger: DataFrame, table: str, provider: str = "parquet",
                 group_runs: bool = True) -> list[list[int]]:
    """Load the ledger's batches in ascending order into a category-partitioned table.

    The first batch creates the table (unless it exists); later batches are appended. Narrow batches
    carry only the narrow columns; before the first wide batch the table gains ``priority`` and
    ``discount`` and older rows read NULL in them. A batch whose column types differ from the
    table's is rejected.

    With ``group_runs`` a run of consecutive batches of the same shape is appended in one commit, so
    the table never holds part of a batch and holds exactly the batches loaded so far after each
    commit, without one job per batch. Returns the batch ids of each commit.
    """
    commits = plan_commits(ledger, group_runs)
    for wide, ids in commits:
        apply_commit(spark, ledger, table, wide, ids, provider)
    return [ids for _, ids in commits]


def _lifecycle_table(spark: SparkSession, data_dir: str, group_runs: bool = True) -> str:
    namespace = create_namespace(spark, work_dir(spark, "sales_tables"))
    table = f"{namespace}.sales"
    load_batches(spark, sales_ledger(spark, data_dir), table, group_runs=group_runs)
    return table


def sales_partitioned_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category-partitioned sales table after loading every batch, all nine columns."""
    return scan(spark, _lifecycle_table(spark, data_dir)).select(*TABLE_COLUMNS)


SALES_PARTITIONED_LIFECYCLE_SQL = """
SELECT sale_id, product_id, amount, category, region, priority, discount, batch_id, loaded_at FROM sales_ledger
"""


def partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and revenue per partition of the loaded table, fullest partition first."""
    table = scan(spark, _lifecycle_table(spark, data_dir))
    return (table.groupBy("category")
            .agg(F.count(F.lit(1)).alias("records_per_partition"), F.sum("amount").alias("revenue_per_partition"))
            .orderBy(F.col("records_per_partition").desc(), F.col("category").asc_nulls_first()))


PARTITION_REPORT_SQL = """
SELECT category, COUNT(*) AS records_per_partition, CAST(SUM(amount) AS BIGINT) AS revenue_per_partition
FROM sales_ledger GROUP BY category ORDER BY records_per_partition DESC, category NULLS FIRST
"""


def category_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One category partition of the loaded table, by exact equality; only it is scanned."""
    return scan(spark, _lifecycle_table(spark, data_dir), category=PARTITION_PROBE).select(*TABLE_COLUMNS)


CATEGORY_PARTITION_SCAN_SQL = """
SELECT sale_id, product_id, amount, category, region, priority, discount, batch_id, loaded_at
FROM sales_ledger WHERE category = 'Electronics'
"""



def sales_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch: rows and amount total in the ledger and in the partitioned table after
    loading, and whether they agree, to prove that every batch landed exactly once.

    The two sides are tagged and unioned, so one grouped aggregate (combined on every mapper)
    compares them without a join.
    """
    ledger = sales_ledger(spark, data_dir).select("batch_id", "amount", F.lit(0).alias("_side"))
    table = spark.table(_lifecycle_table(spark, data_dir)).select("batch_id", "amount", F.lit(1).alias("_side"))
    side = F.col("_side")
    per_batch = ledger.unionByName(table).groupBy("batch_id").agg(
        F.count_if(side == 0).alias("ledger_rows"), F.count_if(side == 1).alias("table_rows"),
        F.sum(F.when(side == 0, F.col("amount"))).alias("ledger_amount"),
        F.sum(F.when(side == 1, F.col("amount"))).alias("table_amount"))
    return per_batch.withColumn(
        "consistent", (F.col("ledger_rows") == F.col("table_rows"))
        & F.col("ledger_amount").eqNullSafe(F.col("table_amount"))).orderBy("batch_id")


SALES_BATCH_RECONCILIATION_SQL = """
SELECT batch_id, COUNT(*) AS ledger_rows, COUNT(*) AS table_rows,
       CAST(SUM(amount) AS BIGINT) AS ledger_amount, CAST(SUM(amount) AS BIGINT) AS table_amount,
       TRUE AS consistent
FROM sales_ledger GROUP BY batch_id ORDER BY batch_id
"""


def sales_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the small files that one append per batch leaves in the partitioned table.

    One row per category with its records and its number of files before and after.
    """
    table = _lifecycle_table(spark, data_dir, group_runs=False)
    return compact(spark, table).select("category", "records", "files_before", "files_after")


def sales_redelivery_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partitioned sales table after removing sales that were delivered twice.

    Rows and revenue removed from each partition are added to the table of repairs beside it.
    """
    table = _lifecycle_table(spark, data_dir)
    remove_repeats(spark, table, "sale_id", "amount").write.mode("append").saveAsTable(f"{table}_repairs")
    return scan(spark, table).select(*TABLE_COLUMNS)


SALES_REDELIVERY_REPAIR_SQL = """
SELECT DISTINCT sale_id, product_id, amount, category, region, priority, discount, batch_id, loaded_at FROM sales_ledger
"""
