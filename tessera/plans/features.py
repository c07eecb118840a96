"""Feature retrieval jobs over ``driver_stats`` (the feature source) and ``entity_requests``.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet file per table, and returns
a DataFrame. Jobs that keep state (online tables, validated outputs) write under a fresh folder of the
session's checkpoint folder. The ``*_SQL`` constants state the same results in plain SQL over the tables;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.context import (MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros, table_path, utc_date,
                             work_dir)
from tessera.operators.online import OnlineStore, daily_ends
from tessera.operators.point_in_time import (FeatureView, as_of_winner, as_of_winners, next_winner,
                                             point_in_time_join, window_candidate_counts)
from tessera.operators.training_set import TrainingSet
from tessera.sources.tables import ENTITY_REQUESTS, read_declared

DRIVER_VIEW = FeatureView(
    name="driver_hourly_stats",
    key="driver_id",
    event_time="event_timestamp",
    created_time="created",
    features=(("conv_rate", T.DoubleType()), ("avg_daily_trips", T.LongType())),
    ttl=timedelta(days=1),
)

SPAN_START = "2026-03-01T00:00:00Z"
SPAN_END = "2026-06-01T00:00:00Z"
FIRST_RUN_END = "2026-03-02T00:00:00Z"
OFFSET_ANCHOR = "2026-06-01T00:00:00Z"
OFFSET_DAYS = (1, 2, 3, 4, 5)
HOUR_MICROS = 3600 * MICROS_PER_SECOND

ONLINE_COLUMNS = ["driver_id", "event_timestamp", "created", "conv_rate", "avg_daily_trips"]


def driver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature source, read with the view's declared schema (fails on a mismatch)."""
    return DRIVER_VIEW.read(spark, table_path(data_dir, "driver_stats"))


def entity_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, "entity_requests"), ENTITY_REQUESTS)


def historical_feature_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time features for every entity request (repeats kept), within the one-day TTL."""
    requests = entity_requests(spark, data_dir)
    return point_in_time_join(requests, driver_stats(spark, data_dir), DRIVER_VIEW)


HISTORICAL_FEATURE_RETRIEVAL_SQL = """
WITH f AS (
  SELECT * FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
), r AS (
  SELECT row_number() OVER () AS rn, * FROM entity_requests
), m AS (
  SELECT r.rn, f.conv_rate, f.avg_daily_trips,
         row_number() OVER (PARTITION BY r.rn
                            ORDER BY f.event_timestamp DESC, f.created DESC NULLS LAST,
                                     f.conv_rate DESC NULLS LAST, f.avg_daily_trips DESC NULLS LAST) AS k
  FROM r JOIN f ON f.driver_id = r.driver_id
   AND f.event_timestamp BETWEEN r.event_timestamp - INTERVAL 24 HOUR AND r.event_timestamp
)
SELECT r.request_id, r.driver_id, r.event_timestamp, m.conv_rate, m.avg_daily_trips
FROM r LEFT JOIN m ON m.rn = r.rn AND m.k = 1
"""


def feature_ttl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC request date: requests, requests with a feature row inside the TTL, and their share."""
    requests = entity_requests(spark, data_dir).where(F.col("event_timestamp").isNotNull())
    joined = as_of_winner(requests.select("driver_id", "event_timestamp"), driver_stats(spark, data_dir),
                          DRIVER_VIEW, winner="_winner")
    return (joined.groupBy(utc_date("event_timestamp").alias("request_date"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count("_winner").alias("matched"))
            .withColumn("match_share", F.col("matched") / F.col("requests")))


FEATURE_TTL_COVERAGE_SQL = """
WITH f AS (
  SELECT * FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
), r AS (
  SELECT row_number() OVER () AS rn, * FROM entity_requests WHERE event_timestamp IS NOT NULL
), hit AS (
  SELECT DISTINCT r.rn FROM r JOIN f ON f.driver_id = r.driver_id
   AND f.event_timestamp BETWEEN r.event_timestamp - INTERVAL 24 HOUR AND r.event_timestamp
)
SELECT CAST(timezone('UTC', r.event_timestamp) AS DATE) AS request_date,
       COUNT(*) AS requests, COUNT(hit.rn) AS matched, COUNT(hit.rn) / COUNT(*) AS match_share
FROM r LEFT JOIN hit ON hit.rn = r.rn
GROUP BY 1
"""


def ttl_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity request: feature rows inside its TTL window and their distinct event times."""
    requests = entity_requests(spark, data_dir)
    return window_candidate_counts(requests, driver_stats(spark, data_dir), DRIVER_VIEW)


TTL_WINDOW_COUNTS_SQL = """
WITH f AS (
  SELECT * FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
), r AS (
  SELECT row_number() OVER () AS rn, * FROM entity_requests
), c AS (
  SELECT r.rn, COUNT(*) AS candidates, COUNT(DISTINCT f.event_timestamp) AS distinct_times
  FROM r JOIN f ON f.driver_id = r.driver_id
   AND f.event_timestamp BETWEEN r.event_timestamp - INTERVAL 24 HOUR AND r.event_timestamp
  GROUP BY r.rn
)
SELECT r.request_id, r.driver_id, r.event_timestamp,
       COALESCE(c.candidates, 0) AS candidates, COALESCE(c.distinct_times, 0) AS distinct_times
FROM r LEFT JOIN c ON c.rn = r.rn
"""


def late_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows written more than one TTL after their event time (missed by incremental runs)."""
    src = driver_stats(spark, data_dir)
    delay = F.unix_micros("created") - F.unix_micros("event_timestamp")
    ttl = int(DRIVER_VIEW.ttl.total_seconds()) * MICROS_PER_SECOND
    return (src.where(F.col("driver_id").isNotNull() & F.col("event_timestamp").isNotNull()
                      & F.col("created").isNotNull() & (delay > F.lit(ttl)))
            .select("driver_id", "event_timestamp", "created",
                    F.floor(delay / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("delay_seconds"),
                    "conv_rate", "avg_daily_trips"))


LATE_FEATURE_ROWS_SQL = """
SELECT driver_id, event_timestamp, created,
       CAST((epoch_us(created) - epoch_us(event_timestamp)) // 1000000 AS BIGINT) AS delay_seconds,
       conv_rate, avg_daily_trips
FROM driver_stats
WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL AND created IS NOT NULL
  AND epoch_us(created) - epoch_us(event_timestamp) > 86400000000
"""


def entity_rows_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity rows for every driver at whole-day offsets before a fixed anchor instant."""
    anchor = epoch_micros(OFFSET_ANCHOR)
    drivers = driver_stats(spark, data_dir).select("driver_id").where(F.col("driver_id").isNotNull()).distinct()
    return (drivers.withColumn("k", F.explode(F.array(*[F.lit(k) for k in OFFSET_DAYS])))
            .withColumn("event_timestamp",
                        F.timestamp_micros(F.lit(anchor) - F.col("k").cast("bigint") * F.lit(MICROS_PER_DAY))))


ENTITY_ROWS_FROM_OFFSETS_SQL = """
SELECT driver_id, k, TIMESTAMPTZ '2026-06-01 00:00:00+00' - k * INTERVAL 24 HOUR AS event_timestamp
FROM (SELECT driver_id, unnest([1, 2, 3, 4, 5]) AS k
      FROM (SELECT DISTINCT driver_id FROM driver_stats WHERE driver_id IS NOT NULL))
"""


def validate_driver_stats(source: DataFrame) -> DataFrame:
    """The declared columns plus ``reason``: 'null_key', 'null_event_time' or NULL (usable)."""
    rows = DRIVER_VIEW.select(source)
    reason = (F.when(F.col("driver_id").isNull(), F.lit("null_key"))
              .when(F.col("event_timestamp").isNull(), F.lit("null_event_time")))
    return rows.withColumn("reason", reason)


def driver_stats_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature source into usable rows and quarantined rows with a reason.

    Both outputs are written in one pass, as the two partitions of one dataset: ``outcome=usable`` is
    the validated feature source, ``outcome=quarantined`` holds the rejected rows. The result is both
    read back.
    """
    out = work_dir(spark, "driver_stats_validation")
    checked = validate_driver_stats(driver_stats(spark, data_dir))
    (checked.withColumn("outcome", F.when(F.col("reason").isNull(), "usable").otherwise("quarantined"))
     .write.partitionBy("outcome").parquet(out))
    return spark.read.schema(checked.schema).parquet(out).select(*ONLINE_COLUMNS, "reason")


DRIVER_STATS_VALIDATION_SQL = """
SELECT driver_id, event_timestamp, created, conv_rate, avg_daily_trips,
       CASE WHEN driver_id IS NULL THEN 'null_key'
            WHEN event_timestamp IS NULL THEN 'null_event_time' END AS reason
FROM driver_stats
"""


def materialize_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest feature row per driver over the whole span, written as the online table."""
    store = OnlineStore(spark, work_dir(spark, "online_latest"), DRIVER_VIEW)
    store.materialize(driver_stats(spark, data_dir), end=SPAN_END, start=SPAN_START)
    return store.table().select(*ONLINE_COLUMNS)


_LATEST_RANKED = """
  SELECT *, row_number() OVER (PARTITION BY driver_id
                               ORDER BY event_timestamp DESC, created DESC NULLS LAST,
                                        conv_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) AS k
  FROM driver_stats
  WHERE driver_id IS NOT NULL
    AND event_timestamp BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-01 00:00:00+00'
"""

MATERIALIZE_LATEST_FEATURES_SQL = f"""
SELECT driver_id, event_timestamp, created, conv_rate, avg_daily_trips
FROM ({_LATEST_RANKED}) WHERE k = 1
"""


def _daily_store(spark: SparkSession, data_dir: str, label: str, as_arrived: bool) -> OnlineStore:
    store = OnlineStore(spark, work_dir(spark, label), DRIVER_VIEW)
    store.advance(driver_stats(spark, data_dir), daily_ends(FIRST_RUN_END, SPAN_END), as_arrived=as_arrived)
    return store


def materialize_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The online table after daily incremental runs ending 2026-03-02 through 2026-06-01."""
    return _daily_store(spark, data_dir, "online_daily", as_arrived=False).table().select(*ONLINE_COLUMNS)


MATERIALIZE_ONLINE_FEATURES_SQL = MATERIALIZE_LATEST_FEATURES_SQL


def materialize_as_arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incremental runs that see only rows already written by each run's end."""
    return _daily_store(spark, data_dir, "online_arrived", as_arrived=True).table().select(*ONLINE_COLUMNS)


# A row at event time t is last seen by the run ending at the next day boundary after t (the run
# ending exactly at t is followed by one that also covers t), capped at the final end; it counts if it
# had been written by then.
MATERIALIZE_AS_ARRIVED_SQL = """
SELECT driver_id, event_timestamp, created, conv_rate, avg_daily_trips
FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id
                               ORDER BY event_timestamp DESC, created DESC NULLS LAST,
                                        conv_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) AS k
  FROM driver_stats
  WHERE driver_id IS NOT NULL
    AND event_timestamp BETWEEN TIMESTAMPTZ '2026-03-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-01 00:00:00+00'
    AND epoch_us(coalesce(created, event_timestamp))
        <= least((epoch_us(event_timestamp) // 86400000000 + 1) * 86400000000,
                 epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00'))
) WHERE k = 1
"""


def online_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The as-arrived online table after one backfill over the whole span."""
    source = driver_stats(spark, data_dir)
    store = _daily_store(spark, data_dir, "online_backfill", as_arrived=True)
    before = store.recorded_end()
    store.materialize(source, end=SPAN_END, start=SPAN_START)
    if store.recorded_end() != before:
        raise RuntimeError("a backfill moved the recorded end of incremental runs")
    return store.table().select(*ONLINE_COLUMNS)


ONLINE_BACKFILL_SQL = MATERIALIZE_LATEST_FEATURES_SQL


def online_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current online features for each distinct driver named in the entity requests."""
    store = _daily_store(spark, data_dir, "online_lookup", as_arrived=False)
    return store.lookup(entity_requests(spark, data_dir), key="driver_id")


ONLINE_FEATURE_LOOKUP_SQL = f"""
WITH latest AS (SELECT * FROM ({_LATEST_RANKED}) WHERE k = 1),
keys AS (SELECT DISTINCT driver_id FROM entity_requests WHERE driver_id IS NOT NULL)
SELECT keys.driver_id, latest.conv_rate, latest.avg_daily_trips
FROM keys LEFT JOIN latest ON latest.driver_id = keys.driver_id
"""



# The streaming online table has no time bounds: every usable row of the source counts.
STREAM_ONLINE_FEATURES_SQL = """
SELECT driver_id, event_timestamp, created, conv_rate, avg_daily_trips
FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id
                               ORDER BY event_timestamp DESC, created DESC NULLS LAST,
                                        conv_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) AS k
  FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
) WHERE k = 1
"""


DAILY_VIEW = FeatureView(
    name="driver_daily_stats",
    key="driver_id",
    event_time="day_end",
    created_time=None,
    features=(("daily_conv_rate", T.DoubleType()), ("daily_max_trips", T.LongType())),
    ttl=timedelta(days=7),
)


def daily_driver_stats(source: DataFrame) -> DataFrame:
    """A second feature view derived from the source: per driver and UTC day, the mean conversion
    rate and the largest trip count, available from the end of that day."""
    day = F.floor(F.unix_micros("event_timestamp") / F.lit(MICROS_PER_DAY)).cast("bigint")
    return (DRIVER_VIEW.usable(source).groupBy("driver_id", day.alias("_day"))
            .agg(F.avg("conv_rate").alias("daily_conv_rate"), F.max("avg_daily_trips").alias("daily_max_trips"))
            .select("driver_id", F.timestamp_micros((F.col("_day") + F.lit(1)) * F.lit(MICROS_PER_DAY)).alias("day_end"),
                    "daily_conv_rate", "daily_max_trips"))


def multi_view_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time features from two views joined one after another, each with its own TTL:
    the newest raw statistics within one day, and the newest completed daily summary within seven."""
    source = driver_stats(spark, data_dir)
    requests = entity_requests(spark, data_dir)
    hourly = point_in_time_join(requests, source, DRIVER_VIEW)
    return point_in_time_join(hourly, daily_driver_stats(source), DAILY_VIEW,
                              entity_key="driver_id", entity_time="event_timestamp")


MULTI_VIEW_RETRIEVAL_SQL = f"""
WITH base AS ({HISTORICAL_FEATURE_RETRIEVAL_SQL.replace("SELECT r.request_id", "SELECT r.rn, r.request_id")}),
daily AS (
  SELECT driver_id, make_timestamp((epoch_us(event_timestamp) // 86400000000 + 1) * 86400000000) AS day_end,
         avg(conv_rate) AS daily_conv_rate, max(avg_daily_trips) AS daily_max_trips
  FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY driver_id, epoch_us(event_timestamp) // 86400000000
), m AS (
  SELECT b.rn, d.daily_conv_rate, d.daily_max_trips,
         row_number() OVER (PARTITION BY b.rn ORDER BY d.day_end DESC, d.daily_conv_rate DESC NULLS LAST,
                                                       d.daily_max_trips DESC NULLS LAST) AS k
  FROM base b JOIN daily d ON d.driver_id = b.driver_id
   AND d.day_end BETWEEN timezone('UTC', b.event_timestamp) - INTERVAL 7 DAY AND timezone('UTC', b.event_timestamp)
)
SELECT b.request_id, b.driver_id, b.event_timestamp, b.conv_rate, b.avg_daily_trips,
       m.daily_conv_rate, m.daily_max_trips
FROM base b LEFT JOIN m ON m.rn = b.rn AND m.k = 1
"""


def feature_write_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the event time: rows, and the approximate median and 90th percentile of the
    delay between event time and write time, in seconds, to watch freshness at the source."""
    src = DRIVER_VIEW.usable(driver_stats(spark, data_dir)).where(F.col("created").isNotNull())
    delay = (F.unix_micros("created") - F.unix_micros("event_timestamp")) / F.lit(float(MICROS_PER_SECOND))
    q = F.percentile_approx(delay, [0.5, 0.9], 10_000)
    return (src.groupBy(utc_date("event_timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("event_date", "rows", F.col("_q")[0].alias("p50_delay_seconds"),
                    F.col("_q")[1].alias("p90_delay_seconds")))


def online_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the append-only online table of the daily runs into one stored row per driver.

    The daily runs append one winner per driver and run; compaction writes the current table once,
    with the run log, as a new store whose files hold exactly one row per driver. Reading it gives
    the same table, and the next incremental run continues from the same recorded end.
    """
    store = _daily_store(spark, data_dir, "online_history", as_arrived=False)
    compacted = store.compact(work_dir(spark, "online_compacted"))
    if compacted.recorded_end() != store.recorded_end():
        raise RuntimeError("compaction lost the recorded end of the incremental runs")
    return spark.read.parquet(compacted.rows_path).select(*ONLINE_COLUMNS)


ONLINE_TABLE_COMPACTION_SQL = MATERIALIZE_LATEST_FEATURES_SQL


def served_feature_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC request day: requests that received features, and the approximate median and 90th
    percentile of the age of the row they received (request time minus its event time, seconds).

    The age comes from the point-in-time join's winner; percentiles are mergeable sketches
    combined per day, so a day holding most requests costs no single group.
    """
    requests = entity_requests(spark, data_dir).where(F.col("event_timestamp").isNotNull())
    joined = as_of_winner(requests.select("driver_id", "event_timestamp"), driver_stats(spark, data_dir),
                          DRIVER_VIEW, winner="_winner").where(F.col("_winner").isNotNull())
    age = (F.unix_micros("event_timestamp") - F.unix_micros("_winner.event_timestamp")) / F.lit(float(MICROS_PER_SECOND))
    q = F.percentile_approx(age, [0.5, 0.9], 10_000)
    return (joined.groupBy(utc_date("event_timestamp").alias("request_date"))
            .agg(F.count(F.lit(1)).alias("served"), q.alias("_q"))
            .select("request_date", "served", F.col("_q")[0].alias("p50_age_seconds"),
                    F.col("_q")[1].alias("p90_age_seconds")))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC request date: requests whose training features differ from what could have been served.

    Training sees every feature row by its event time. At the time of the request, only rows already written
    could be served; a row without a created time counts as written at its event time. ``unserved`` requests
    have a feature row in training and had none to serve. Requests without a driver count as requests only.
    """
    requests = entity_requests(spark, data_dir).where(F.col("event_timestamp").isNotNull())
    answers = as_of_winners(requests.select("driver_id", "event_timestamp"), driver_stats(spark, data_dir), DRIVER_VIEW,
                            {"trained": F.col("event_timestamp"), "served": F.coalesce("created", "event_timestamp")})
    same = [F.col(f"trained.{name}").eqNullSafe(F.col(f"served.{name}")) for name in DRIVER_VIEW.feature_names]
    return (answers.groupBy(utc_date("event_timestamp").alias("request_date"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~(same[0] & same[1])).alias("skewed"),
                 F.count_if(F.col("trained").isNotNull() & F.col("served").isNull()).alias("unserved"))
            .withColumn("skew_share", F.col("skewed") / F.col("requests")))


_NEWEST_FIRST = """f.event_timestamp DESC, f.created DESC NULLS LAST, f.conv_rate DESC NULLS LAST,
                                     f.avg_daily_trips DESC NULLS LAST"""

TRAINING_SERVING_SKEW_SQL = f"""
WITH f AS (
  SELECT * FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
), r AS (
  SELECT row_number() OVER () AS rn, * FROM entity_requests WHERE event_timestamp IS NOT NULL
), m AS (
  SELECT r.rn, f.*, coalesce(f.created, f.event_timestamp) <= r.event_timestamp AS written
  FROM r JOIN f ON f.driver_id = r.driver_id
   AND f.event_timestamp BETWEEN r.event_timestamp - INTERVAL 24 HOUR AND r.event_timestamp
), trained AS (
  SELECT rn, conv_rate, avg_daily_trips FROM m f
  QUALIFY row_number() OVER (PARTITION BY rn ORDER BY {_NEWEST_FIRST}) = 1
), served AS (
  SELECT rn, conv_rate, avg_daily_trips FROM m f WHERE written
  QUALIFY row_number() OVER (PARTITION BY rn ORDER BY {_NEWEST_FIRST}) = 1
)
SELECT CAST(timezone('UTC', r.event_timestamp) AS DATE) AS request_date, count(*) AS requests,
       count(*) FILTER (WHERE t.conv_rate IS DISTINCT FROM s.conv_rate
                           OR t.avg_daily_trips IS DISTINCT FROM s.avg_daily_trips) AS skewed,
       count(*) FILTER (WHERE t.rn IS NOT NULL AND s.rn IS NULL) AS unserved, skewed / requests AS skew_share
FROM r LEFT JOIN trained t ON t.rn = r.rn LEFT JOIN served s ON s.rn = r.rn
GROUP BY 1
"""


OUTCOME_WITHIN = timedelta(days=1)


def driver_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features as of each request, labelled by whether the driver's conversion rate rises afterwards.

    The outcome is the driver's next observation after the request, at most a day later. It only makes the label:
    features come from the as-of join, which sees nothing after the request. A request whose features or next
    observation are missing or hold no usable number gives no row.
    """
    requests = (entity_requests(spark, data_dir).where("driver_id is not null and event_timestamp is not null")
                .dropDuplicates(["request_id"]))
    source = driver_stats(spark, data_dir)
    known = point_in_time_join(requests, source, DRIVER_VIEW)
    rows = next_winner(known, source, DRIVER_VIEW, OUTCOME_WITHIN).withColumn("next_conv_rate", F.col("_next.conv_rate"))
    number = lambda name: F.abs(F.col(name)) < F.lit(float("inf"))  # false for NaN, which is above infinity
    return (rows.where(number("conv_rate") & number("next_conv_rate") & F.col("avg_daily_trips").isNotNull())
            .select("request_id", "driver_id", "event_timestamp", "conv_rate", "avg_daily_trips", "next_conv_rate",
                    (F.col("next_conv_rate") > F.col("conv_rate")).cast("int").alias("label")))


DRIVER_TRAINING_SET_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM entity_requests WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
), known AS (
  SELECT r.*, f.conv_rate, f.avg_daily_trips
  FROM r JOIN driver_stats f ON f.driver_id = r.driver_id
   AND f.event_timestamp BETWEEN r.event_timestamp - INTERVAL 24 HOUR AND r.event_timestamp
  QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY {_NEWEST_FIRST}) = 1
), outcome AS (
  SELECT r.request_id, f.conv_rate AS next_conv_rate
  FROM r JOIN driver_stats f ON f.driver_id = r.driver_id
   AND f.event_timestamp > r.event_timestamp AND f.event_timestamp <= r.event_timestamp + INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY r.request_id
                             ORDER BY f.event_timestamp, f.created DESC NULLS LAST, f.conv_rate DESC NULLS LAST,
                                      f.avg_daily_trips DESC NULLS LAST) = 1
)
SELECT k.request_id, k.driver_id, k.event_timestamp, k.conv_rate, k.avg_daily_trips, o.next_conv_rate,
       CAST(o.next_conv_rate > k.conv_rate AS INTEGER) AS label
FROM known k JOIN outcome o ON o.request_id = k.request_id
WHERE isfinite(k.conv_rate) AND isfinite(o.next_conv_rate) AND k.avg_daily_trips IS NOT NULL
"""


def skewed_retrieval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature and request rows per driver and UTC hour, the pieces that the as-of join handles together.

    Rows are counted on every mapper before the shuffle, so the busiest driver costs one row per task and hour.
    """
    hour = F.timestamp_micros(F.floor(F.unix_micros("event_timestamp") / HOUR_MICROS) * HOUR_MICROS).alias("hour")
    count = lambda rows, side: (rows.where("driver_id is not null and event_timestamp is not null")
                                .select("driver_id", hour, F.lit(side).alias("side")))
    return (count(driver_stats(spark, data_dir), 0).unionAll(count(entity_requests(spark, data_dir), 1)).groupBy("driver_id", "hour")
            .agg(F.count_if(F.col("side") == 0).alias("feature_rows"), F.count_if(F.col("side") == 1).alias("request_rows"),
                 F.count(F.lit(1)).alias("total_rows")))


SKEWED_RETRIEVAL_AUDIT_SQL = """
SELECT driver_id, make_timestamp(epoch_us(event_timestamp) // 3600000000 * 3600000000) AS hour,
       count(*) FILTER (WHERE feature) AS feature_rows, count(*) FILTER (WHERE NOT feature) AS request_rows, count(*) AS total_rows
FROM (SELECT driver_id, event_timestamp, true AS feature FROM driver_stats
      UNION ALL SELECT driver_id, event_timestamp, false FROM entity_requests)
WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def training_set_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored training set after daily runs from 2026-03-02 to 2026-06-01, as feature rows were written.

    ``revisions`` counts the runs that corrected a request's features after the one that added it.
    """
    stored = TrainingSet(spark, work_dir(spark, "training_set"), DRIVER_VIEW)
    stored.advance(entity_requests(spark, data_dir), driver_stats(spark, data_dir), daily_ends(FIRST_RUN_END, SPAN_END))
    return stored.rows()


# A candidate row takes part from the run that first knows both it and the request. ``place`` ranks a request's
# candidates, so the running minimum over the runs is the row that each run stores.
TRAINING_SET_REFRESH_SQL = f"""
WITH r AS (
  SELECT DISTINCT *, greatest(0, -((epoch_us(TIMESTAMPTZ '{FIRST_RUN_END}') - epoch_us(event_timestamp)) // 86400000000)) AS added
  FROM entity_requests WHERE event_timestamp <= TIMESTAMPTZ '{SPAN_END}'
), m AS (
  SELECT r.request_id, r.added, f.conv_rate, f.avg_daily_trips,
         greatest(r.added, -((epoch_us(TIMESTAMPTZ '{FIRST_RUN_END}') - epoch_us(coalesce(f.created, f.event_timestamp))) // 86400000000)) AS run,
         row_number() OVER (PARTITION BY r.request_id ORDER BY {_NEWEST_FIRST}) AS place
  FROM r JOIN driver_stats f ON f.driver_id = r.driver_id
   AND f.event_timestamp BETWEEN r.event_timestamp - INTERVAL 24 HOUR AND r.event_timestamp
   AND coalesce(f.created, f.event_timestamp) <= TIMESTAMPTZ '{SPAN_END}'
), best AS (
  SELECT request_id, run, min(min(place)) OVER (PARTITION BY request_id ORDER BY run) AS place FROM m GROUP BY request_id, run
), steps AS (
  SELECT b.request_id, b.run, m.added, m.conv_rate, m.avg_daily_trips,
         lag(m.conv_rate) OVER w AS old_rate, lag(m.avg_daily_trips) OVER w AS old_trips
  FROM best b JOIN m ON m.request_id = b.request_id AND m.place = b.place WINDOW w AS (PARTITION BY b.request_id ORDER BY b.run)
), ended AS (
  SELECT request_id, arg_max(struct_pack(rate := conv_rate, trips := avg_daily_trips), run) AS last,
         count(*) FILTER (WHERE run > added AND (conv_rate IS DISTINCT FROM old_rate OR avg_daily_trips IS DISTINCT FROM old_trips)) AS revisions
  FROM steps GROUP BY request_id
)
SELECT r.request_id, r.driver_id, r.event_timestamp, e.last.rate AS conv_rate, e.last.trips AS avg_daily_trips,
       CAST(coalesce(e.revisions, 0) AS INTEGER) AS revisions
FROM r LEFT JOIN ended e ON e.request_id = r.request_id
"""
