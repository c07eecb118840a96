"""Streaming jobs: whole-table runs equal their batch jobs, and a stop and restart on the same
checkpoint neither loses nor repeats input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans.features import driver_stats_validation
from tessera.streaming.features import read_quarantine
from tessera.streaming.serving import read_scored
from table_checks import Result, assert_same, duck, normalized
from tessera.operators.catalog import create_namespace, evolve_append, partition_columns, scan
from tessera.operators.compaction import location
from tessera.operators.online import OnlineStore, latest_per_key
from tessera.plans import features, sales, serving, trials
from tessera.plans.features import DRIVER_VIEW
from tessera.streaming import features as sfeat
from tessera.streaming import sales as ssales
from tessera.streaming import serving as sserv
from tessera.streaming import trials as strials
from tessera.streaming.common import run_available


def _land(df, folder, parts):
    """Write ``df`` as separate arrival folders, one per filter, under ``folder``."""
    for i, cond in enumerate(parts):
        df.where(cond).write.parquet(f"{folder}/arrival{i}")


def test_whole_table_runs_match(spark, odd_dir):
    assert_same(sfeat.stream_feature_quarantine(spark, odd_dir), duck(odd_dir, features.DRIVER_STATS_VALIDATION_SQL))
    assert_same(sfeat.stream_online_features(spark, odd_dir).where("event_timestamp IS NOT NULL"),
                duck(odd_dir, features.MATERIALIZE_LATEST_FEATURES_SQL))
    assert_same(ssales.stream_sales_ingest(spark, odd_dir), duck(odd_dir, sales.SALES_PARTITIONED_LIFECYCLE_SQL))
    assert_same(strials.stream_trial_early_stopping(spark, odd_dir), duck(odd_dir, trials.MEDIAN_STOP_DECISIONS_SQL),
                digits=12)
    got = sserv.stream_request_scoring(spark, odd_dir)
    want = serving.inference_request_scoring(spark, odd_dir)
    assert normalized(got.collect()) == normalized(want.collect())


def test_online_features_restart(spark, small_dir, tmp_path):
    src = features.driver_stats(spark, small_dir)
    land, ck = str(tmp_path / "land"), str(tmp_path / "ck")
    store = OnlineStore(spark, str(tmp_path / "store"), DRIVER_VIEW)
    glob = f"{land}/*/*.parquet"
    first = F.hash("driver_id", "created") % 3 == 0
    src.where(first).write.parquet(f"{land}/arrival0")
    run_available(sfeat.start_online(spark, glob, store, ck, max_files_per_trigger=1))
    src.where(~first).write.parquet(f"{land}/arrival1")
    run_available(sfeat.start_online(spark, glob, store, ck))
    run_available(sfeat.start_online(spark, glob, store, ck))
    assert normalized(store.table().collect()) == normalized(latest_per_key(src, DRIVER_VIEW).collect())


def test_quarantine_and_sales_restart(spark, odd_dir, tmp_path):
    ledger = sales.sales_ledger(spark, odd_dir)
    land = str(tmp_path / "sales")
    ns_table = f"{create_namespace(spark, str(tmp_path / 'tables'))}.sales"
    glob = f"{land}/*/*.parquet"
    _land(ledger, land, [F.col("batch_id") <= 30])
    run_available(ssales.start_ingest(spark, glob, ns_table, str(tmp_path / "ck"), max_files_per_trigger=1))
    assert spark.table(ns_table).count() == ledger.where("batch_id <= 30").count()
    ledger.where("batch_id > 30 AND batch_id <= 70").write.parquet(f"{land}/arrival1")
    ledger.where("batch_id > 70").write.parquet(f"{land}/arrival2")
    run_available(ssales.start_ingest(spark, glob, ns_table, str(tmp_path / "ck"), max_files_per_trigger=1))
    run_available(ssales.start_ingest(spark, glob, ns_table, str(tmp_path / "ck")))
    assert_same(spark.table(ns_table).select(*sales.TABLE_COLUMNS), duck(odd_dir, sales.SALES_PARTITIONED_LIFECYCLE_SQL))

    stats = features.driver_stats(spark, odd_dir)
    qland, out, ck = str(tmp_path / "q"), str(tmp_path / "qout"), str(tmp_path / "qck")
    _land(stats, qland, [F.hash("driver_id", "created") % 2 == 0])
    run_available(sfeat.start_quarantine(spark, f"{qland}/*/*.parquet", out, ck))
    stats.where(F.hash("driver_id", "created") % 2 != 0).write.parquet(f"{qland}/arrival1")
    run_available(sfeat.start_quarantine(spark, f"{qland}/*/*.parquet", out, ck))
    run_available(sfeat.start_quarantine(spark, f"{qland}/*/*.parquet", out, ck))
    assert_same(sfeat.read_quarantine(spark, out), duck(odd_dir, features.DRIVER_STATS_VALIDATION_SQL))


def test_early_stopping_restart_with_late_reports(spark, odd_dir, tmp_path):
    reports = trials.reports(spark, odd_dir)
    log = trials.trials_log(spark, odd_dir)
    land, out, ck = str(tmp_path / "m"), str(tmp_path / "mout"), str(tmp_path / "mck")
    late = F.col("reported_at") > F.lit("2026-04-20").cast("timestamp")
    reports.where(~late).write.parquet(f"{land}/arrival0")
    run_available(strials.start_early_stopping(spark, f"{land}/*/*.parquet", log, out, ck))
    reports.where(late).write.parquet(f"{land}/arrival1")
    reports.where(late).limit(50).write.parquet(f"{land}/arrival2")
    run_available(strials.start_early_stopping(spark, f"{land}/*/*.parquet", log, out, ck, max_files_per_trigger=1))
    assert_same(strials.read_decisions(spark, out, log), duck(odd_dir, trials.MEDIAN_STOP_DECISIONS_SQL), digits=12)


def test_sales_append_cut_off_halfway_is_completed(spark, odd_dir, tmp_path):
    ledger = sales.sales_ledger(spark, odd_dir).where("batch_id <= 4")
    table = f"{create_namespace(spark, str(tmp_path / 'tables'))}.sales"
    ssales.apply_epoch(spark, ledger.where("batch_id <= 2"), table)
    late, rows = ledger.where("batch_id > 2"), lambda frame: normalized(frame.select("sale_id", "batch_id", "category", "amount").collect())
    # the next micro-batch stopped while the files of its append were landing: some rows are in the table, and
    # some in a new partition that the catalog has not been told of
    wide, ids = sales.plan_commits(late)[0]
    part = sales.commit_rows(late, wide, ids).where("category in ('Books', 'Home')")
    evolve_append(spark, table, part.where("sale_id % 2 = 0"))
    folder = location(spark, table)
    new = sales.commit_rows(late, wide, ids).where("category = 'Clothing'")
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (category = 'Clothing')")
    new.drop("category").write.mode("overwrite").parquet(f"{folder}/category=Clothing")
    expected = rows(ledger.where("category <> 'Clothing' or category is null or batch_id > 2"))
    for _ in range(2):  # the second time, everything has landed
        ssales.apply_epoch(spark, late, table, replay=True)
        assert rows(scan(spark, table)) == expected
    assert partition_columns(spark, table) == ["category"]


def test_sales_stream_repeats_only_what_is_missing(spark, odd_dir, tmp_path, monkeypatch):
    ledger = sales.sales_ledger(spark, odd_dir).where("batch_id between 58 and 63")
    table = f"{create_namespace(spark, str(tmp_path / 'tables'))}.sales"
    land = str(tmp_path / "land")
    _land(ledger, land, [F.col("batch_id") <= 59, F.col("batch_id").between(60, 61), F.col("batch_id") > 61])
    start = lambda: run_available(ssales.start_ingest(spark, f"{land}/*/*.parquet", table, str(tmp_path / "ck"), max_files_per_trigger=1))
    plain, calls = ssales.evolve_append, []

    def stop_after(spark, name, rows):
        plain(spark, name, rows)
        calls.append(name)
        if len(calls) in (2, 4):
            raise RuntimeError("stopped")

    monkeypatch.setattr(ssales, "evolve_append", stop_after)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            start()
    start()
    assert_same(scan(spark, table).select(*sales.TABLE_COLUMNS), Result(sales.TABLE_COLUMNS, [tuple(row) for row in ledger.collect()]))


def test_request_scoring_restart(spark, odd_dir, tmp_path):
    requests = serving.predict_requests(spark, odd_dir)
    land, out, ck = str(tmp_path / "req"), str(tmp_path / "out"), str(tmp_path / "ck")
    first = F.col("received_at") < F.lit("2026-04-15").cast("timestamp")
    requests.where(first).write.parquet(f"{land}/arrival0")
    coefficients = (0.5, [0.01, -0.02, 0.03, 0.0, 0.001, -0.001, 0.002, 0.1])
    run_available(sserv.start_scoring(spark, f"{land}/*/*.parquet", out, ck, *coefficients))
    requests.where(~first).write.parquet(f"{land}/arrival1")
    run_available(sserv.start_scoring(spark, f"{land}/*/*.parquet", out, ck, *coefficients, max_files_per_trigger=1))
    run_available(sserv.start_scoring(spark, f"{land}/*/*.parquet", out, ck, *coefficients))
    parsed = serving.parse_requests(requests)
    want = serving.score_instances(serving.instance_rows(parsed), *coefficients)
    assert normalized(sserv.read_scored(spark, out).collect()) == normalized(want.collect())
    dead = spark.read.parquet(f"{out}/dead_letter").select("request_id")
    assert dead.count() == dead.distinct().count() == serving.rejected_rows(parsed).count()


def test_outputs_without_rows(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/driver_stats.parquet").limit(0).write.parquet(str(tmp_path / "driver_stats.parquet"))
    assert driver_stats_validation(spark, str(tmp_path)).count() == 0
    assert read_quarantine(spark, str(tmp_path / "none")).count() == 0
    assert read_scored(spark, str(tmp_path / "none")).count() == 0
