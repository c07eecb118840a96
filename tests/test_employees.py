"""Employee table jobs against their SQL statements."""

from __future__ import annotations

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck, normalized, sized_dir
from tessera.plans import employees as emp

CHECKED = [
    ("employee_table_ctas", emp.employee_table_ctas, emp.EMPLOYEE_TABLE_CTAS_SQL),
    ("parquet_table_consistency", emp.parquet_table_consistency, emp.PARQUET_TABLE_CONSISTENCY_SQL),
    ("object_store_roundtrip", emp.object_store_roundtrip, emp.OBJECT_STORE_ROUNDTRIP_SQL),
    ("csv_object_roundtrip", emp.csv_object_roundtrip, emp.CSV_OBJECT_ROUNDTRIP_SQL),
    ("employee_global_aggregates", emp.employee_global_aggregates, emp.EMPLOYEE_GLOBAL_AGGREGATES_SQL),
    ("employee_describe_stats", emp.employee_describe_stats, emp.EMPLOYEE_DESCRIBE_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CHECKED, ids=[c[0] for c in CHECKED])
@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_matches_sql(spark, name, job, sql, size):
    data_dir = sized_dir(size)
    assert_same(job(spark, data_dir), duck(data_dir, sql), digits=12 if name == "csv_object_roundtrip" else 9)


def test_ctas_sees_only_early_statements(spark):
    data_dir = sized_dir("sf0.1")
    derived = emp.employee_table_ctas(spark, data_dir)
    late = duck(data_dir, "SELECT COUNT(*) FROM employees WHERE created_at >= TIMESTAMPTZ '2026-04-15 00:00:00+00' AND age > 25").rows[0][0]
    total = duck(data_dir, "SELECT COUNT(*) FROM employees WHERE age > 25").rows[0][0]
    assert late > 0 and derived.count() == total - late


def test_upper_uses_full_case_mapping(spark):
    from pyspark.sql import functions as F
    row = spark.range(1).select(F.upper(F.lit("straße ǆ")).alias("u")).first()
    assert row.u == "STRASSE Ǆ"


def test_consistency_filter_reaches_both_scans(spark, odd_dir):
    plan = emp.parquet_table_consistency(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedFilters: [IsNotNull(age), GreaterThan(age,25)]") == 2


def test_statement_load_keeps_rows_around_a_clock_change(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        # 05:30 and 06:30 UTC are both 01:30 local time on the day the clocks go back
        rows = (spark.createDataFrame([(1, 1793511000), (2, 1793514600)], "id bigint, at bigint")
                .select("id", F.timestamp_seconds("at").alias("created_at")))
        spark.sql("DROP TABLE IF EXISTS clock_change")
        spark.sql("CREATE TABLE clock_change (id BIGINT, created_at TIMESTAMP) USING parquet")
        times = emp.load_by_statement(spark, rows, "clock_change", str(tmp_path / "staging"))
        assert [t // 1_000_000 for t in times] == [1793511000, 1793514600]
        assert sorted(r.id for r in spark.table("clock_change").collect()) == [1, 2]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_totals_with_nan(spark, tmp_path):
    rows = [(1, "a", 30, float("nan")), (2, "b", 40, 2.0)]
    (spark.createDataFrame(rows, "id bigint, name string, age int, salary double")
     .withColumn("created_at", F.timestamp_seconds(F.lit(0))).write.parquet(str(tmp_path / "employees.parquet")))
    total = emp.employee_global_aggregates(spark, str(tmp_path)).first()
    assert total.rows == 2 and total.sum_salary != total.sum_salary and total.avg_salary != total.avg_salary


def test_each_delivery_has_its_own_load_stamp(spark, odd_dir):
    before = datetime.now()
    rows = emp.employee_load_stamps(spark, odd_dir).collect()
    source = emp.employees(spark, odd_dir).drop("created_at").collect()
    assert normalized([r[:4] for r in rows]) == normalized(source)
    (first,), (second,) = ({r.created_at for r in rows if r.id % 2 == odd} for odd in (1, 0))
    assert before <= first < second <= datetime.now()
