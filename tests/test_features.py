"""Feature retrieval jobs against their SQL statements, on generated tables and on odd rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck, normalized, sized_dir
from tessera.operators.online import OnlineStore, daily_ends
from tessera.operators.point_in_time import point_in_time_join, window_candidate_counts
from tessera.plans import features as feat

CHECKED = [
    ("historical_feature_retrieval", feat.historical_feature_retrieval, feat.HISTORICAL_FEATURE_RETRIEVAL_SQL),
    ("feature_ttl_coverage", feat.feature_ttl_coverage, feat.FEATURE_TTL_COVERAGE_SQL),
    ("ttl_window_counts", feat.ttl_window_counts, feat.TTL_WINDOW_COUNTS_SQL),
    ("training_serving_skew", feat.training_serving_skew, feat.TRAINING_SERVING_SKEW_SQL),
    ("driver_training_set", feat.driver_training_set, feat.DRIVER_TRAINING_SET_SQL),
    ("skewed_retrieval_audit", feat.skewed_retrieval_audit, feat.SKEWED_RETRIEVAL_AUDIT_SQL),
    ("late_feature_rows", feat.late_feature_rows, feat.LATE_FEATURE_ROWS_SQL),
    ("entity_rows_from_offsets", feat.entity_rows_from_offsets, feat.ENTITY_ROWS_FROM_OFFSETS_SQL),
    ("driver_stats_validation", feat.driver_stats_validation, feat.DRIVER_STATS_VALIDATION_SQL),
    ("materialize_latest_features", feat.materialize_latest_features, feat.MATERIALIZE_LATEST_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))


@pytest.mark.parametrize("name,job,sql", CHECKED[:6], ids=[c[0] for c in CHECKED[:6]])
def test_matches_sql_on_generated_tables(spark, mid_dir, name, job, sql):
    assert_same(job(spark, mid_dir), duck(mid_dir, sql))


def _ts(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


@pytest.fixture
def edge_features(spark):
    rows = [
        (1, "2024-01-01 10:00:00", "2024-01-01 10:05:00", 0.1, 10),
        (1, "2024-01-02 10:00:00", "2024-01-02 10:05:00", 0.2, 20),
        (1, "2024-01-02 10:00:00", "2024-01-02 11:00:00", 0.25, 25),
        (2, "2024-01-01 00:00:00", "2024-01-01 00:05:00", 0.5, 50),
        (3, "2024-01-01 08:00:00", "2024-01-01 08:05:00", 0.7, 70),
        (3, "2024-01-01 09:00:00", "2024-01-01 09:05:00", None, 71),
        (None, "2024-01-01 09:00:00", "2024-01-01 09:05:00", 0.9, 99),
    ]
    data = [(k, _ts(e), _ts(c), r, t) for k, e, c, r, t in rows]
    return spark.createDataFrame(data, feat.DRIVER_VIEW.schema)


def test_point_in_time_edges(spark, edge_features):
    requests = [
        (1, 1, "2024-01-01 09:59:59", None, None),
        (2, 1, "2024-01-01 10:00:00", 0.1, 10),
        (3, 1, "2024-01-02 12:00:00", 0.25, 25),
        (4, 2, "2024-01-02 00:00:00", 0.5, 50),
        (5, 2, "2024-01-02 00:00:01", None, None),
        (6, 3, "2024-01-01 10:00:00", None, 71),
        (7, 4, "2024-01-01 10:00:00", None, None),
        (8, None, "2024-01-01 10:00:00", None, None),
        (9, 1, None, None, None),
        (3, 1, "2024-01-02 12:00:00", 0.25, 25),
    ]
    ent = spark.createDataFrame([(i, k, _ts(t) if t else None) for i, k, t, _, _ in requests],
                                "request_id bigint, driver_id bigint, event_timestamp timestamp")
    for bucket in (None, timedelta(days=1), timedelta(hours=8), timedelta(seconds=432)):
        got = point_in_time_join(ent, edge_features, feat.DRIVER_VIEW, bucket=bucket).collect()
        assert len(got) == len(requests)
        found = sorted((r.request_id, r.conv_rate, r.avg_daily_trips) for r in got)
        want = sorted((i, c, t) for i, _, _, c, t in requests)
        assert found == want


def test_window_counts_any_bucket(spark, edge_features):
    ent = spark.createDataFrame(
        [(1, 1, _ts("2024-01-02 10:00:00")), (2, 1, _ts("2024-01-02 09:59:59")), (3, 2, _ts("2024-01-02 00:00:00")),
         (4, 2, _ts("2024-01-02 00:00:01")), (5, None, _ts("2024-01-02 00:00:01"))],
        "request_id bigint, driver_id bigint, event_timestamp timestamp")
    for bucket in (None, timedelta(days=1), timedelta(hours=3), timedelta(seconds=432)):
        got = {r.request_id: (r.candidates, r.distinct_times)
               for r in window_candidate_counts(ent, edge_features, feat.DRIVER_VIEW, bucket=bucket).collect()}
        assert got == {1: (3, 2), 2: (1, 1), 3: (1, 1), 4: (0, 0), 5: (0, 0)}


def test_window_counts_keep_repeats_and_requests_without_features(spark, edge_features):
    ent = spark.createDataFrame([(1, 3, _ts("2024-01-01 09:00:00"))] * 2 + [(2, 3, None), (3, 9, _ts("2024-01-01 09:00:00"))],
                                "request_id bigint, driver_id bigint, event_timestamp timestamp")
    counted = lambda source: sorted((r.request_id, r.candidates, r.distinct_times)
                                    for r in window_candidate_counts(ent, source, feat.DRIVER_VIEW).collect())
    assert counted(edge_features.union(edge_features)) == [(1, 4, 2), (1, 4, 2), (2, 0, 0), (3, 0, 0)]
    assert counted(edge_features.limit(0)) == [(1, 0, 0), (1, 0, 0), (2, 0, 0), (3, 0, 0)]


def test_online_store_runs_resume_and_backfill(spark, edge_features, tmp_path):
    store = OnlineStore(spark, str(tmp_path / "store"), feat.DRIVER_VIEW)
    store.advance(edge_features, [_ts("2024-01-01 12:00:00")])
    first = {r.driver_id: r.avg_daily_trips for r in store.table().collect()}
    assert first == {1: 10, 2: 50, 3: 71}
    store.advance(edge_features, [_ts("2024-01-01 12:00:00"), _ts("2024-01-02 12:00:00")])
    again = {r.driver_id: r.avg_daily_trips for r in store.table().collect()}
    assert again == {1: 25, 2: 50, 3: 71}
    assert store.recorded_end() == datetime(2024, 1, 2, 12)
    store.materialize(edge_features, end=_ts("2024-01-02 12:00:00"))
    assert {r.driver_id: r.avg_daily_trips for r in store.table().collect()} == again
    store.materialize(edge_features, end=_ts("2024-01-03 00:00:00"), start=_ts("2023-12-01 00:00:00"))
    assert store.recorded_end() == datetime(2024, 1, 2, 12)
    looked = {r.driver_id: r.avg_daily_trips for r in store.lookup(
        spark.createDataFrame([(1,), (4,), (None,), (1,)], "driver_id bigint")).collect()}
    assert looked == {1: 25, 4: None}


def test_incremental_equals_one_shot(spark, small_dir):
    source = feat.driver_stats(spark, small_dir)
    ends = daily_ends("2026-03-02T00:00:00Z", "2026-03-20T00:00:00Z")
    import tempfile
    store = OnlineStore(spark, tempfile.mkdtemp(prefix="store-"), feat.DRIVER_VIEW)
    store.advance(source, ends[:7])
    store.advance(source, ends)
    one = OnlineStore(spark, tempfile.mkdtemp(prefix="store-"), feat.DRIVER_VIEW)
    one.materialize(source, end="2026-03-20T00:00:00Z", start="2026-03-01T00:00:00Z")
    assert normalized(store.table().collect()) == normalized(one.table().collect())


def test_schema_mismatch_fails(spark, tmp_path):
    bad = tmp_path / "bad.parquet"
    spark.createDataFrame([(1, "x")], "driver_id bigint, event_timestamp string").write.parquet(str(bad))
    with pytest.raises(ValueError):
        feat.DRIVER_VIEW.read(spark, str(bad))


def test_runs_together_equal_runs_one_by_one(spark, small_dir, tmp_path):
    source = feat.driver_stats(spark, small_dir)
    ends = daily_ends("2026-03-02T00:00:00Z", "2026-03-09T00:00:00Z")
    for as_arrived in (False, True):
        apart = OnlineStore(spark, str(tmp_path / f"apart{as_arrived}"), feat.DRIVER_VIEW)
        apart.advance(source, ends, as_arrived=as_arrived, together=False)
        joint = OnlineStore(spark, str(tmp_path / f"joint{as_arrived}"), feat.DRIVER_VIEW)
        joint.advance(source, ends[:3], as_arrived=as_arrived)
        joint.advance(source, ends, as_arrived=as_arrived, runs_per_pass=2)
        assert joint.recorded_end() == apart.recorded_end()
        rows = lambda st: st.spark.read.parquet(st.rows_path).collect()
        assert normalized(rows(joint)) == normalized(rows(apart))


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_multi_view_matches_sql(spark, size):
    data_dir = sized_dir(size)
    assert_same(feat.multi_view_retrieval(spark, data_dir), duck(data_dir, feat.MULTI_VIEW_RETRIEVAL_SQL))


def test_clashing_feature_names_fail(spark, small_dir):
    requests = feat.entity_requests(spark, small_dir).withColumn("conv_rate", F.lit(1.0))
    with pytest.raises(ValueError):
        point_in_time_join(requests, feat.driver_stats(spark, small_dir), feat.DRIVER_VIEW)


def test_write_delay_quantiles_within_bounds(spark, small_dir):
    import math
    got = {r.event_date: r for r in feat.feature_write_delay(spark, small_dir).collect()}
    rows = duck(small_dir, """SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS d,
        (epoch_us(created) - epoch_us(event_timestamp)) / 1e6 AS delay FROM driver_stats
        WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL AND created IS NOT NULL""").rows
    by_day = {}
    for d, v in rows:
        by_day.setdefault(d, []).append(v)
    assert set(got) == set(by_day)
    for d, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[d].rows == n
        for q, v in ((0.5, got[d].p50_delay_seconds), (0.9, got[d].p90_delay_seconds)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)


def test_compaction_keeps_the_table_and_one_row_per_driver(spark, odd_dir):
    got = feat.online_table_compaction(spark, odd_dir)
    assert_same(got, duck(odd_dir, feat.ONLINE_TABLE_COMPACTION_SQL))
    assert got.count() == got.select("driver_id").distinct().count()


def test_served_feature_age_within_rank_bounds(spark, small_dir):
    import math
    got = {r.request_date: r for r in feat.served_feature_age(spark, small_dir).collect()}
    ages = {}
    rows = duck(small_dir, f"""
        WITH f AS (SELECT * FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL),
        r AS (SELECT row_number() OVER () AS rn, * FROM entity_requests WHERE event_timestamp IS NOT NULL),
        m AS (SELECT r.rn, r.event_timestamp AS t, f.event_timestamp AS e,
                     row_number() OVER (PARTITION BY r.rn ORDER BY f.event_timestamp DESC) AS k
              FROM r JOIN f ON f.driver_id = r.driver_id
               AND f.event_timestamp BETWEEN r.event_timestamp - INTERVAL 24 HOUR AND r.event_timestamp)
        SELECT CAST(timezone('UTC', t) AS DATE), (epoch_us(t) - epoch_us(e)) / 1e6 FROM m WHERE k = 1""").rows
    for d, a in rows:
        ages.setdefault(d, []).append(a)
    assert set(got) == set(ages)
    for d, values in ages.items():
        values.sort()
        n = len(values)
        assert got[d].served == n
        for q, v in ((0.5, got[d].p50_age_seconds), (0.9, got[d].p90_age_seconds)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)


def test_training_set_edges(spark, tmp_path):
    # Made-up observations: the next one may be at either end of the day after the request, or unusable.
    stats = [(1, "2024-01-01 10:00:00", "2024-01-01 10:00:00", 0.1, 10), (1, "2024-01-02 10:00:00", "2024-01-02 10:00:00", 0.3, 11),
             (1, "2024-01-02 10:00:00", "2024-01-02 09:00:00", 0.05, 11),
             (2, "2024-01-01 10:00:00", None, 0.4, 5), (2, "2024-01-01 11:00:00", None, None, 5), (2, "2024-01-01 12:00:00", None, 0.9, 5),
             (3, "2024-01-01 10:00:00", None, 0.4, 5), (3, "2024-01-01 11:00:00", None, float("nan"), 5),
             (4, "2024-01-01 10:00:00", None, 0.4, None), (4, "2024-01-01 11:00:00", None, 0.5, 1)]
    requests = [(1, 1, "2024-01-01 10:00:00"), (1, 1, "2024-01-01 10:00:00"), (2, 1, "2024-01-01 09:59:59"), (3, 1, "2024-01-01 10:00:01"),
                (4, 2, "2024-01-01 10:30:00"), (5, 2, "2024-01-01 11:30:00"), (6, 3, "2024-01-01 10:30:00"), (7, 4, "2024-01-01 10:30:00"),
                (8, 1, None), (9, None, "2024-01-01 10:00:00")]
    instant = lambda text: _ts(text) if text else None
    spark.createDataFrame([(k, instant(e), instant(c), r, t) for k, e, c, r, t in stats],
                          feat.DRIVER_VIEW.schema).write.parquet(str(tmp_path / "driver_stats.parquet"))
    spark.createDataFrame([(i, k, instant(t)) for i, k, t in requests], "request_id bigint, driver_id bigint, event_timestamp timestamp") \
        .write.parquet(str(tmp_path / "entity_requests.parquet"))
    got = feat.driver_training_set(spark, str(tmp_path)).collect()
    assert sorted((r.request_id, r.conv_rate, r.next_conv_rate, r.label) for r in got) == [(1, 0.1, 0.3, 1), (3, 0.1, 0.3, 1)]
