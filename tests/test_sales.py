"""Sales jobs against their SQL statements, plus the partitioned table's load rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck, sized_dir
from tessera.operators.catalog import SchemaChange, create_as_select, create_namespace, evolve_append, scan
from tessera.operators import compaction, repeats
from tessera.plans import sales

CHECKED = [
    ("category_report", sales.category_report, sales.CATEGORY_REPORT_SQL),
    ("region_report", sales.region_report, sales.REGION_REPORT_SQL),
    ("cross_report", sales.cross_report, sales.CROSS_REPORT_SQL),
    ("batch_row_counts", sales.batch_row_counts, sales.BATCH_ROW_COUNTS_SQL),
    ("distinct_pairs", sales.distinct_pairs, sales.DISTINCT_PAIRS_SQL),
    ("high_value_sales", sales.high_value_sales, sales.HIGH_VALUE_SALES_SQL),
    ("top_sales", sales.top_sales, sales.TOP_SALES_SQL),
    ("star_sales_report", sales.star_sales_report, sales.STAR_SALES_REPORT_SQL),
    ("sales_partitioned_lifecycle", sales.sales_partitioned_lifecycle, sales.SALES_PARTITIONED_LIFECYCLE_SQL),
    ("partition_report", sales.partition_report, sales.PARTITION_REPORT_SQL),
    ("category_partition_scan", sales.category_partition_scan, sales.CATEGORY_PARTITION_SCAN_SQL),
    ("sales_batch_reconciliation", sales.sales_batch_reconciliation, sales.SALES_BATCH_RECONCILIATION_SQL),
    ("sales_redelivery_repair", sales.sales_redelivery_repair, sales.SALES_REDELIVERY_REPAIR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))


#: Reports whose row order is part of the result.
SORTED = [
    ("category_report", sales.category_report), ("region_report", sales.region_report),
    ("cross_report", sales.cross_report), ("batch_row_counts", sales.batch_row_counts),
    ("partition_report", sales.partition_report),
]


@pytest.mark.parametrize("name,job", SORTED, ids=[c[0] for c in SORTED])
def test_sorted_reports_keep_their_order(spark, odd_dir, name, job):
    sql = dict((checked, text) for checked, _, text in CHECKED)[name]
    assert "ORDER BY" in sql
    assert_same(job(spark, odd_dir), duck(odd_dir, sql), ordered=True)


@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_quantiles_within_rank_bounds(spark, size):
    odd_dir = sized_dir(size)
    got = {r.category: r for r in sales.approx_category_amount_quantiles(spark, odd_dir).collect()}
    amounts = {}
    for r in sales.sales_ledger(spark, odd_dir).select("category", "amount").collect():
        amounts.setdefault(r.category, [])
        if r.amount is not None:
            amounts[r.category].append(r.amount)
    assert set(got) == set(amounts)
    import math
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_partition_scan_reads_one_partition(spark, odd_dir):
    df = sales.category_partition_scan(spark, odd_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(category" in plan and "Electronics" in plan


def test_high_value_filter_is_pushed(spark, odd_dir):
    plan = sales.high_value_sales(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,300)]" in plan


def test_batches_one_by_one_equal_grouped(spark, odd_dir):
    ledger = sales.sales_ledger(spark, odd_dir).where(F.col("batch_id").between(58, 63))
    ns = create_namespace(spark, str(__import__("tempfile").mkdtemp()))
    commits = sales.load_batches(spark, ledger, f"{ns}.one", group_runs=False)
    assert commits == [[b] for b in range(58, 64)]
    grouped = sales.load_batches(spark, ledger, f"{ns}.grouped")
    assert grouped == [[58], [59, 60], [61, 62, 63]]
    a = spark.table(f"{ns}.one").select(*sales.TABLE_COLUMNS).collect()
    b = spark.table(f"{ns}.grouped").select(*sales.TABLE_COLUMNS).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    assert spark.table(f"{ns}.one").where("batch_id <= 60 AND priority IS NOT NULL").count() == 0


def test_type_change_is_rejected(spark, tmp_path):
    ns = create_namespace(spark, str(tmp_path))
    spark.createDataFrame([(1, "a")], "id bigint, category string").write.partitionBy("category") \
        .saveAsTable(f"{ns}.t")
    with pytest.raises(SchemaChange):
        evolve_append(spark, f"{ns}.t", spark.createDataFrame([("x", "a")], "id string, category string"))
    evolve_append(spark, f"{ns}.t", spark.createDataFrame([(2, "b", 5)], "id bigint, category string, extra int"))
    rows = sorted((r.id, r.category, r.extra) for r in spark.table(f"{ns}.t").collect())
    assert rows == [(1, "a", None), (2, "b", 5)]


# Made-up categories that a folder name can't keep as they are.
HARD_TO_STORE = [None, "", "~", "~~", "a~", "__HIVE_DEFAULT_PARTITION__", "__HIVE_DEFAULT_PARTITION__~", " ", "a/b=c%20'\\\"", "\n", "é"]


def test_partition_values_are_kept(spark, tmp_path):
    table = f"{create_namespace(spark, str(tmp_path))}.sales"
    rows = [(i, category) for i, category in enumerate(HARD_TO_STORE)]
    frame = spark.createDataFrame(rows, "id long, category string")
    create_as_select(spark, table, frame.where("id < 5"), partition_by=("category",))
    evolve_append(spark, table, frame.where("id >= 5"))
    assert sorted(map(tuple, scan(spark, table).collect())) == rows
    for number, category in rows[1:]:
        one = scan(spark, table, category=category)
        assert [tuple(row) for row in one.collect()] == [(number, category)]
        assert len(one.inputFiles()) == len(rows) or "PartitionFilters: [isnotnull(category" in one._jdf.queryExecution().toString()
    evolve_append(spark, table, frame)
    report = compaction.compact(spark, table).collect()
    assert sorted(map(str, report)) == sorted(f"Row(category={category!r}, records=2, files_before=2, files_after=1)" for _, category in rows)
    assert sorted(map(tuple, scan(spark, table).collect())) == sorted(rows * 2)


def test_compaction_survives_stops(spark, odd_dir, tmp_path, monkeypatch):
    ledger = sales.sales_ledger(spark, odd_dir).where("batch_id between 58 and 64")
    table = f"{create_namespace(spark, str(tmp_path))}.sales"
    sales.load_batches(spark, ledger, table, group_runs=False)
    rows = lambda: sorted(map(str, scan(spark, table).select(*ledger.columns).collect()))
    batches = {row[0]: row[1] for row in ledger.groupBy("category").agg(F.count_distinct("batch_id")).collect()}
    expected, statements = sorted(map(str, ledger.collect())), []

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(compaction, "switch", stop)  # a stop after writing
    with pytest.raises(RuntimeError):
        compaction.compact(spark, table)
    assert rows() == expected
    monkeypatch.undo()

    def stop_at_third(value):
        statements.append(value)
        return stop() if len(statements) > 6 else "'" + str(value).replace("'", "\\'") + "'" if value is not None else "NULL"

    monkeypatch.setattr(compaction, "literal", stop_at_third)  # a stop after some partitions
    with pytest.raises(RuntimeError):
        compaction.compact(spark, table)
    spark.catalog.refreshTable(table)
    assert rows() == expected
    monkeypatch.undo()

    done = compaction.compact(spark, table).collect()
    assert rows() == expected and all(row.files_after == 1 for row in done)
    assert sum(row.files_before > 1 for row in done) > 0 and all(row.files_before <= max(1, 8 * batches[row.category]) for row in done)
    files = set(spark.table(table).inputFiles())
    compaction.compact(spark, table)
    assert set(spark.table(table).inputFiles()) == files
    evolve_append(spark, table, ledger.where("batch_id = 64"))
    compaction.compact(spark, table)
    assert all(row.files_after == 1 for row in compaction.compact(spark, table).collect())
    assert len(rows()) == len(expected) + ledger.where("batch_id = 64").count()


def test_compaction_spreads_large_partitions(spark, tmp_path):
    table = f"{create_namespace(spark, str(tmp_path))}.numbers"
    create_as_select(spark, table, spark.range(0, 40_000, 1, 12).selectExpr("id", "'a' AS kind"), partition_by=("kind",))
    first, second = compaction.compact(spark, table, file_bytes=40_000).collect(), compaction.compact(spark, table, file_bytes=40_000).collect()
    assert first[0].files_before == 12 and 1 < first[0].files_after < 12
    assert second[0].files_before == second[0].files_after == first[0].files_after
    assert spark.table(table).agg(F.count("*"), F.sum("id")).first() == (40_000, 40_000 * 39_999 // 2)


#: Made-up sales: copies within a partition, across partitions, of an empty and a NULL category, and rows without an id.
REPEATED = [(1, 10, "a"), (1, 10, "a"), (2, 20, "a"), (3, 30, "b"), (3, 31, "a"), (4, 40, None), (4, 40, None), (5, 50, ""), (5, 50, ""),
            (6, 60, "c"), (None, 7, "a"), (None, 7, "a"), (2, 20, "d")]


def test_repair_keeps_one_of_each(spark, tmp_path, monkeypatch):
    table = f"{create_namespace(spark, str(tmp_path))}.sales"
    create_as_select(spark, table, spark.createDataFrame(REPEATED, "id long, amount long, kind string"), partition_by=("kind",))
    rows = lambda: sorted(map(str, scan(spark, table).collect()))
    untouched = set(spark.table(table).where("kind = 'c'").inputFiles())
    relocate, moved = repeats.relocate, []

    def stop_at_third(*args):
        moved.append(args)
        if len(moved) == 3:
            raise RuntimeError("stopped")
        relocate(*args)

    monkeypatch.setattr(repeats, "relocate", stop_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        repeats.remove_repeats(spark, table, "id", "amount")
    spark.catalog.refreshTable(table)
    assert {row.id for row in scan(spark, table).collect()} == {1, 2, 3, 4, 5, 6, None}
    monkeypatch.undo()

    repeats.remove_repeats(spark, table, "id", "amount")
    kept = scan(spark, table).collect()
    assert sorted((row.id or 0) for row in kept) == [0, 0, 1, 2, 3, 4, 5, 6]
    assert {(row.id, row.kind) for row in kept if row.id in (4, 5)} == {(4, None), (5, "")}
    before, files = rows(), set(spark.table(table).inputFiles())
    assert untouched <= files
    assert repeats.remove_repeats(spark, table, "id", "amount").count() == 0
    assert rows() == before and set(spark.table(table).inputFiles()) == files


def test_repair_reports_what_it_removed(spark, tmp_path):
    table = f"{create_namespace(spark, str(tmp_path))}.sales"
    create_as_select(spark, table, spark.createDataFrame(REPEATED, "id long, amount long, kind string"), partition_by=("kind",))
    removed = {row.kind: (row.removed_rows, row.removed_total) for row in repeats.remove_repeats(spark, table, "id", "amount").collect()}
    # of the copies of sale 3, the one with the smaller amount stays
    assert removed == {"a": (2, 41), None: (1, 40), "": (1, 50), "d": (1, 20)}
