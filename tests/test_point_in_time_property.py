"""Property: the as-of join and the window counts equal a brute-force search, for any bucket width
that divides the TTL, on small generated rows with ties, NULLs and repeats."""

from __future__ import annotations

import dataclasses
import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tessera.operators.point_in_time import as_of_winners, next_winner, point_in_time_join, window_candidate_counts
from tessera.plans.features import DRIVER_VIEW

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
minutes = st.integers(min_value=0, max_value=3 * 24 * 60)
feature_row = st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.one_of(st.none(), minutes),
                        st.one_of(st.none(), minutes), st.one_of(st.none(), st.sampled_from([0.1, 0.5, float("nan")])),
                        st.one_of(st.none(), st.integers(0, 3)))
request_row = st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.one_of(st.none(), minutes))


def _key(f):
    """Rank of a feature row: event time, created, conv_rate, trips; NULL lowest, NaN highest."""
    def num(v):
        if v is None:
            return (0, 0.0)
        return (2, 0.0) if isinstance(v, float) and math.isnan(v) else (1, v)
    return (f[1], num(f[2]), num(f[3]), num(f[4]))


def _brute(features, requests, ttl_minutes=24 * 60):
    out = []
    for i, (k, t) in enumerate(requests):
        cands = [f for f in features if k is not None and t is not None and f[0] == k and f[1] is not None
                 and (ttl_minutes is None or t - ttl_minutes <= f[1]) and f[1] <= t]
        best = max(cands, key=_key) if cands else None
        out.append((i, best[3] if best else None, best[4] if best else None, len(cands),
                    len({f[1] for f in cands})))
    return out


def _ts(m):
    return None if m is None else T0 + timedelta(minutes=m)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(feature_row, max_size=25), st.lists(request_row, min_size=1, max_size=12),
       st.sampled_from([None, timedelta(days=1), timedelta(hours=6), timedelta(minutes=90)]),
       st.booleans())
def test_as_of_equals_brute_force(spark, features, requests, bucket, with_ttl):
    view = DRIVER_VIEW if with_ttl else dataclasses.replace(DRIVER_VIEW, ttl=None)
    fdf = spark.createDataFrame([(k, _ts(e), _ts(c), r, t) for k, e, c, r, t in features], DRIVER_VIEW.schema)
    rdf = spark.createDataFrame([(i, k, _ts(t)) for i, (k, t) in enumerate(requests)],
                                "request_id bigint, driver_id bigint, event_timestamp timestamp")
    joined = {r.request_id: (r.conv_rate, r.avg_daily_trips)
              for r in point_in_time_join(rdf, fdf, view, bucket=bucket).collect()}
    counts = {r.request_id: (r.candidates, r.distinct_times)
              for r in window_candidate_counts(rdf, fdf, view, bucket=bucket).collect()}
    assert len(joined) == len(requests)
    for i, rate, trips, n, d in _brute(features, requests, 24 * 60 if with_ttl else None):
        got_rate, got_trips = joined[i]
        same_rate = (got_rate is None and rate is None) or (
            got_rate is not None and rate is not None and (got_rate == rate or (math.isnan(got_rate) and math.isnan(rate))))
        assert same_rate and got_trips == trips, (i, joined[i], rate, trips)
        assert counts[i] == (n, d)


def _row(winner):
    """A winner as comparable text; times as minutes since the start."""
    if winner is None:
        return None
    at = lambda t: None if t is None else round((t.timestamp() - T0.timestamp()) / 60)
    return str((at(winner.event_timestamp), at(winner.created), winner.conv_rate, winner.avg_daily_trips))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(feature_row, max_size=25), st.lists(request_row, min_size=1, max_size=12),
       st.sampled_from([None, timedelta(days=1), timedelta(hours=6), timedelta(minutes=90)]))
def test_written_and_next_rows_equal_brute_force(spark, features, requests, bucket):
    fdf = spark.createDataFrame([(k, _ts(e), _ts(c), r, t) for k, e, c, r, t in features], DRIVER_VIEW.schema)
    rdf = spark.createDataFrame([(i, k, _ts(t)) for i, (k, t) in enumerate(requests)],
                                "request_id bigint, driver_id bigint, event_timestamp timestamp")
    answers = as_of_winners(rdf, fdf, DRIVER_VIEW, {"trained": F.col("event_timestamp"), "served": F.coalesce("created", "event_timestamp")},
                            bucket=bucket).collect()
    following = {r.request_id: _row(r._next) for r in next_winner(rdf, fdf, DRIVER_VIEW, timedelta(days=1), bucket=bucket).collect()}
    assert len(answers) == len(following) == len(requests)
    text = lambda rows: str(max(rows, key=_key)[1:]) if rows else None
    for row in answers:
        key, time = requests[row.request_id]
        mine = [f for f in features if None not in (key, time, f[1]) and f[0] == key]
        seen = [f for f in mine if time - 1440 <= f[1] <= time]
        later = [f for f in mine if time < f[1] <= time + 1440]
        assert _row(row.trained) == text(seen)
        assert _row(row.served) == text([f for f in seen if (f[1] if f[2] is None else f[2]) <= time])
        assert following[row.request_id] == text([f for f in later if f[1] == min(f[1] for f in later)])
