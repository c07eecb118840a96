"""Physical plans: no copies of feature rows in the as-of join, map-side combining for loss curves
and latest values."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from tessera.operators.point_in_time import window_candidate_counts
from tessera.operators.tuning import loss_curves
from tessera.plans import features, trials


def test_as_of_join_shuffles_each_feature_row_once(spark, small_dir):
    plan = features.historical_feature_retrieval(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Expand" not in plan
    assert "isnotnull(driver_id" in plan and "isnotnull(event_timestamp" in plan


def test_loss_curves_reduce_before_the_shuffle(spark, small_dir):
    plan = loss_curves(trials.reports(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(trial_id")


def test_latest_values_use_partial_aggregation(spark, small_dir):
    plan = features.materialize_latest_features(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "Window" not in plan


def shuffled_rows(node) -> int:
    """Rows written by all shuffles of an executed plan; one that is read again counts once."""
    if "QueryStage" in node.nodeName():
        return shuffled_rows(node.plan())
    if node.nodeName() == "AdaptiveSparkPlan":
        return shuffled_rows(node.executedPlan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if node.nodeName() == "Exchange" else 0
    children = node.children()
    return own + sum(shuffled_rows(children.apply(at)) for at in range(children.length()))


def test_window_counts_shuffle_feature_rows_once(spark):
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(1, start + timedelta(minutes=at), None, 0.5, 1) for at in range(5 * 24 * 60)]
    requests = spark.createDataFrame([(1, 1, start + timedelta(days=3, minutes=30))],
                                     "request_id bigint, driver_id bigint, event_timestamp timestamp")
    counts = window_candidate_counts(requests, spark.createDataFrame(rows, features.DRIVER_VIEW.schema), features.DRIVER_VIEW)
    assert [(row.candidates, row.distinct_times) for row in counts.collect()] == [(1441, 1441)]
    # besides the feature rows: totals of 120 hours, and the rows of two hours that matter to the request
    assert len(rows) <= shuffled_rows(counts._jdf.queryExecution().executedPlan()) < len(rows) + 300
