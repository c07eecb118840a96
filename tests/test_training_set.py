"""The stored training set: one pass, several passes, stops and requests that arrive late."""

from __future__ import annotations

import pytest

from table_checks import assert_same, duck, normalized
from tessera.operators.online import daily_ends
from tessera.operators.training_set import TrainingSet
from tessera.plans import features

ENDS = daily_ends(features.FIRST_RUN_END, features.SPAN_END)


def test_refresh_matches_sql(spark, odd_dir):
    assert_same(features.training_set_refresh(spark, odd_dir), duck(odd_dir, features.TRAINING_SET_REFRESH_SQL))


def test_several_passes_and_a_stop_give_the_same_set(spark, small_dir, tmp_path, monkeypatch):
    stored = TrainingSet(spark, str(tmp_path / "set"), features.DRIVER_VIEW)
    requests, source = features.entity_requests(spark, small_dir), features.driver_stats(spark, small_dir)
    assert stored.advance(requests, source, ENDS[:40]) == 40
    before = normalized(stored.rows().collect())

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(type(spark), "createDataFrame", stop)  # the set is written, its runs aren't recorded
    with pytest.raises(RuntimeError, match="stopped"):
        stored.advance(requests, source, ENDS[:41])
    monkeypatch.undo()
    assert normalized(stored.rows().collect()) == before

    assert [stored.advance(requests, source, ends) for ends in (ENDS[:41], ENDS[:41], ENDS)] == [1, 0, len(ENDS) - 41]
    assert_same(stored.rows(), duck(small_dir, features.TRAINING_SET_REFRESH_SQL))


#: Made-up rows: a late correction, one that changes nothing, one that is too old, and a better row written in time.
STATS = """
SELECT 1L AS driver_id, timestamp'2026-03-05 08:00:00' AS event_timestamp, timestamp'2026-03-05 08:01:00' AS created, 0.5D AS conv_rate, 3L AS avg_daily_trips
UNION ALL SELECT 1, timestamp'2026-03-05 09:00:00', timestamp'2026-03-07 09:00:00', 0.6, 3
UNION ALL SELECT 1, timestamp'2026-03-05 09:30:00', timestamp'2026-03-08 09:00:00', 0.6, 3
UNION ALL SELECT 1, timestamp'2026-03-05 07:00:00', timestamp'2026-03-09 09:00:00', 0.9, 9
UNION ALL SELECT 2, timestamp'2026-03-03 08:00:00', NULL, 0.1, 1
"""


def test_revisions_count_changes_only(spark, tmp_path):
    source = spark.sql(STATS)
    requests = spark.sql("""SELECT 1L AS request_id, 1L AS driver_id, timestamp'2026-03-05 10:00:00' AS event_timestamp
                            UNION ALL SELECT 1, 1, timestamp'2026-03-05 10:00:00' UNION ALL SELECT 2, 2, timestamp'2026-03-05 10:00:00'
                            UNION ALL SELECT 3, NULL, timestamp'2026-03-05 10:00:00' UNION ALL SELECT 4, 1, NULL
                            UNION ALL SELECT 5, 1, timestamp'2027-03-05 10:00:00'""")
    stored = TrainingSet(spark, str(tmp_path / "set"), features.DRIVER_VIEW)
    values = lambda: {row.request_id: (row.conv_rate, row.avg_daily_trips, row.revisions) for row in stored.rows().collect()}
    stored.advance(requests.where("request_id > 1"), source, ENDS[:5])
    assert values() == {2: (None, None, 0), 3: (None, None, 0)}
    stored.advance(requests, source, ENDS[:6])  # the first request arrives a day late and sees what is known by then
    assert values() == {1: (0.5, 3, 0), 2: (None, None, 0), 3: (None, None, 0)}
    stored.advance(requests, source, ENDS)
    assert values() == {1: (0.6, 3, 1), 2: (None, None, 0), 3: (None, None, 0)}
