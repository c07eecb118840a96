"""Employee table jobs: typed DDL and statement-by-statement inserts, create-as-select, file and
catalog round trips, object-store round trips and column summaries."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import epoch_micros, work_dir
from tessera.functions.numeric import exact_sum
from tessera.functions.random import keyed_uniform, keyed_uniform_sql
from tessera.operators import catalog
from tessera.operators.stats import count_consistency, describe_columns
from tessera.sources.files import object_uri, read_csv, write_csv, write_parquet
from tessera.sources.tables import EMPLOYEES, read_table

log = logging.getLogger(__name__)

CTAS_CUTOFF = "2026-04-15T00:00:00Z"
AGE_FILTER = 25
MOCK_SEED = "42"
STORE_BUCKET = "tessera-data"


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def load_by_statement(spark: SparkSession, source: DataFrame, table: str, staging: str,
                      on_cutoff=None, cutoff: str | None = None) -> list:
    """Insert the source's rows one statement per distinct ``created_at``, in ascending order.

    The rows are first staged once, partitioned by statement number, so each statement reads only
    its own partition and the whole load reads the source once rather than once per statement.
    ``on_cutoff`` runs once, after the last statement before ``cutoff`` (or at the end if every
    statement is earlier). Only the distinct insert times reach the driver.
    """
    # times travel as microseconds since the epoch, which no local time zone can shift
    instant = F.unix_micros("created_at")
    times = [r[0] for r in source.select(instant).distinct().orderBy(instant).collect()]
    numbers = spark.createDataFrame(list(enumerate(times)), "_statement int, _instant bigint")
    # one row per statement: bounded by the number of statements, not by the rows
    source.join(F.broadcast(numbers), instant == F.col("_instant")).drop("_instant").write.partitionBy("_statement").parquet(staging)
    cut_micros = epoch_micros(cutoff) if cutoff else None
    fired = False
    for i, t in enumerate(times):
        if on_cutoff and not fired and cut_micros is not None and t >= cut_micros:
            on_cutoff()
            fired = True
        catalog.insert(spark, table, spark.read.parquet(staging).where(F.col("_statement") == F.lit(i)))
    if on_cutoff and not fired:
        on_cutoff()
    return times


DERIVED_TABLE_STATEMENT = """
CREATE TABLE {derived} USING parquet AS
SELECT id, upper(name) AS upper_name, age * 12 AS age_months, salary
FROM {source}
WHERE age > :min_age
"""


def employee_table_ctas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed employee table, insert statement by statement, derive the filtered table by
    CREATE TABLE AS SELECT after the statements before the cutoff, then inspect the catalog."""
    base = work_dir(spark, "employee_tables")
    namespace = catalog.create_namespace(spark, f"{base}/tables")
    source_table, derived_table = f"{namespace}.employees", f"{namespace}.employees_over_25"
    catalog.drop_table(spark, source_table)
    catalog.create_table(spark, source_table, EMPLOYEES)

    def derive():
        spark.sql(DERIVED_TABLE_STATEMENT.format(derived=catalog.quote(derived_table),
                                                 source=catalog.quote(source_table)), args={"min_age": AGE_FILTER})

    rows = employees(spark, data_dir)
    load_by_statement(spark, rows, source_table, f"{base}/staging", on_cutoff=derive, cutoff=CTAS_CUTOFF)
    log.info("namespaces: %s", catalog.namespaces(spark))
    log.info("tables in %s: %s", namespace, catalog.tables_in(spark, namespace))
    log.info("columns of %s: %s", source_table, catalog.describe(spark, source_table))
    log.info("properties of %s: %s", derived_table, catalog.properties(spark, derived_table))
    return spark.table(derived_table).select("id", "upper_name", "age_months", "salary")


EMPLOYEE_TABLE_CTAS_SQL = """
SELECT id, replace(upper(name), 'ẞ', 'SS') AS upper_name, age * 12 AS age_months, salary
FROM employees
WHERE age > 25 AND created_at < TIMESTAMPTZ '2026-04-15 00:00:00+00'
"""


def parquet_table_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employees as Parquet files and as a catalog table, read both back and compare
    total and filtered (age > 25) row counts. The filter reaches both scans."""
    base = work_dir(spark, "employee_copies")
    rows = employees(spark, data_dir)
    write_parquet(rows, f"{base}/parquet", mode="overwrite")
    namespace = catalog.create_namespace(spark, f"{base}/tables")
    table = f"{namespace}.employees"
    rows.write.mode("overwrite").format("parquet").saveAsTable(table)
    files, tab = spark.read.parquet(f"{base}/parquet"), spark.table(table)
    return count_consistency(files, tab, F.col("age") > F.lit(AGE_FILTER), names=("parquet", "table"))


PARQUET_TABLE_CONSISTENCY_SQL = """
SELECT COUNT(*) AS parquet_rows, COUNT(*) AS table_rows,
       COUNT(*) FILTER (WHERE age > 25) AS parquet_filtered, COUNT(*) FILTER (WHERE age > 25) AS table_filtered,
       TRUE AS consistent
FROM employees
"""


def object_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employee ids as an integer column ``value`` to a bucket and key in overwrite mode,
    twice, and read the dataset back: the second write replaces the first. The key holds a fresh
    run id, so an overwrite only ever replaces this run's own earlier write."""
    key = f"roundtrip/{uuid.uuid4().hex[:12]}/values.parquet"
    uri = object_uri(spark, STORE_BUCKET, key, stand_in=work_dir(spark, "object_store"))
    values = employees(spark, data_dir).select(F.col("id").alias("value"))
    write_parquet(values, uri, mode="overwrite")
    write_parquet(values, uri, mode="overwrite")
    return spark.read.parquet(uri)


OBJECT_STORE_ROUNDTRIP_SQL = "SELECT id AS value FROM employees"


def mock_table(keys: DataFrame, key: str = "id", seed: str = MOCK_SEED) -> DataFrame:
    """Mock labelled rows, one per key: ``feature_1`` in [0, 1), ``feature_2`` an integer in
    [100, 200) and ``label`` 'A' or 'B', each an independent keyed uniform draw."""
    return keys.select(
        F.col(key).alias("id"),
        keyed_uniform(f"{seed}/feature_1", key).alias("feature_1"),
        (F.lit(100) + F.floor(keyed_uniform(f"{seed}/feature_2", key) * F.lit(100))).cast("bigint").alias("feature_2"),
        F.when(keyed_uniform(f"{seed}/label", key) < F.lit(0.5), F.lit("A")).otherwise(F.lit("B")).alias("label"))


def csv_object_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the mock table keyed by employee id, store it as CSV with a header in a bucket and
    read it back with inferred types."""
    key = f"mock/{uuid.uuid4().hex[:12]}/mock_data.csv"
    uri = object_uri(spark, STORE_BUCKET, key, stand_in=work_dir(spark, "object_store"))
    write_csv(mock_table(employees(spark, data_dir).select("id")), uri)
    back = read_csv(spark, uri)
    return back.select(F.col("id").cast("bigint"), F.col("feature_1").cast("double"),
                       F.col("feature_2").cast("bigint"), F.col("label").cast("string"))


CSV_OBJECT_ROUNDTRIP_SQL = f"""
SELECT id,
       {keyed_uniform_sql(MOCK_SEED + '/feature_1', 'id')} AS feature_1,
       CAST(100 + floor({keyed_uniform_sql(MOCK_SEED + '/feature_2', 'id')} * 100) AS BIGINT) AS feature_2,
       CASE WHEN {keyed_uniform_sql(MOCK_SEED + '/label', 'id')} < 0.5 THEN 'A' ELSE 'B' END AS label
FROM employees
"""


def employee_global_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, average age and salary total and average over the whole table."""
    salary_sum = exact_sum(F.col("salary"))
    return employees(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("age").alias("avg_age"),
        salary_sum.alias("sum_salary"), (salary_sum / F.count("salary")).alias("avg_salary"))


EMPLOYEE_GLOBAL_AGGREGATES_SQL = """
SELECT COUNT(*) AS rows, AVG(age) AS avg_age,
       sum_salary, sum_salary / COUNT(salary) AS avg_salary
FROM employees, (
  SELECT CASE WHEN bool_or(NOT isfinite(salary)) THEN SUM(salary)
              ELSE CAST(SUM(CAST(CASE WHEN isfinite(salary) THEN salary END AS DECIMAL(38, 10))) AS DOUBLE)
         END AS sum_salary
  FROM employees)
GROUP BY sum_salary
"""


def employee_describe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of age and salary."""
    return describe_columns(employees(spark, data_dir), [("age", F.col("age")), ("salary", F.col("salary"))])


EMPLOYEE_DESCRIBE_STATS_SQL = """
SELECT 'age' AS "column", COUNT(age) AS count, AVG(age) AS mean, STDDEV_SAMP(age) AS stddev,
       CAST(MIN(age) AS DOUBLE) AS min, CAST(MAX(age) AS DOUBLE) AS max FROM employees
UNION ALL
SELECT 'salary', COUNT(salary), AVG(salary), STDDEV_SAMP(salary), MIN(salary), MAX(salary) FROM employees
"""


def employee_load_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee table after two deliveries, odd ids and then even ids, each row stamped with the time
    of the statement that inserted it: reading rows stamped later than the first gives the second."""
    table = f"{catalog.create_namespace(spark, work_dir(spark, 'stamped_tables'))}.employees"
    catalog.create_table(spark, table, EMPLOYEES)
    rows, odd = employees(spark, data_dir), F.col("id") % 2 != 0
    for delivery in (odd, ~odd):
        catalog.insert_stamped(spark, table, rows.where(delivery))
    return spark.table(table).select("id", "name", "age", "salary", "created_at")
