"""Feature views and point-in-time (as-of) joins.

A feature view describes a keyed, timestamped source: the entity key, the event time at which the
values held, the time the row was written, a time-to-live and the typed feature columns.

The as-of join answers, for each entity row ``(key, t)``: which feature row of that key has the
greatest rank among rows with ``t - ttl <= event_time <= t``? Rank is the event time, then the created
time (NULL lowest), then the feature values in declared order (NULL lowest, NaN above numbers). That is
exactly Spark's ordering of ``struct(event_time, created, *features)``, so the winner is a ``max`` of
that struct, and all features of the answer come from one row.

Plan. Rows are cut by ``(key, time bucket)``, with buckets that divide the TTL (one hour for a
one-day TTL by default). Each feature row is shuffled once, into its own bucket. A request at time
``t`` in bucket ``j`` can see rows of bucket ``j`` up to ``t`` and rows of the ``k = ttl / bucket``
buckets before it. For those earlier buckets only their best row matters (rank starts with the event
time, so the best row of the latest non-empty bucket beats all older ones, and if it is older than
the TTL so is everything before it). So:

1. ``tops``: the best row per ``(key, bucket)``, a grouped ``max`` with map-side combining that also
   flags the buckets holding requests;
2. ``carry-in``: for every bucket that holds requests, the best top of the ``k`` buckets before it, a
   range window over the tops table, partitioned by key (a key has one top per bucket at most);
3. the feature rows, the carry-in row (placed just before the bucket starts) and the requests of a
   bucket are windowed together by time with a running ``max``; the TTL is checked on the result.

A key that holds a third of all rows is therefore spread over one partition per bucket, and a finer
bucket cuts it further without copying any feature row; only the tops table grows (at most one row
per key and bucket). A view without a TTL uses the same plan with every earlier bucket in reach (a
growing frame, which Spark evaluates incrementally) and no age check.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import check_schema

_KEY, _TIME, _SIDE, _BUCKET, _FEAT, _ENT = "_pit_key", "_pit_t", "_pit_side", "_pit_b", "_pit_f", "_pit_e"


@dataclass(frozen=True)
class FeatureView:
    """A keyed, timestamped feature source.

    ``features`` lists ``(name, type)`` pairs; their order is the tie-breaking order of the as-of join.
    ``ttl`` of ``None`` means no lower bound on the age of a feature row.
    """

    name: str
    key: str
    event_time: str
    created_time: str | None
    features: tuple[tuple[str, T.DataType], ...]
    ttl: timedelta | None = timedelta(days=1)
    key_type: T.DataType = field(default_factory=T.LongType)

    @property
    def feature_names(self) -> list[str]:
        return [name for name, _ in self.features]

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(self.key, self.key_type), T.StructField(self.event_time, T.TimestampType())]
        if self.created_time:
            fields.append(T.StructField(self.created_time, T.TimestampType()))
        fields += [T.StructField(n, t) for n, t in self.features]
        return T.StructType(fields)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the view's Parquet source with the declared schema; fail on a mismatch."""
        check_schema(spark.read.parquet(path).schema, self.schema, f"feature view {self.name}")
        return spark.read.schema(self.schema).parquet(path)

    def select(self, source: DataFrame) -> DataFrame:
        """Check a DataFrame against the declared schema and keep the declared columns."""
        check_schema(source.schema, self.schema, f"feature view {self.name}")
        return source.select(*[f.name for f in self.schema.fields])

    def rank(self, prefix: str | None = None) -> Column:
        """``struct(event_time, created, *features)``: its ordering is the winner's ordering."""
        def c(name: str) -> Column:
            return F.col(f"{prefix}.{name}" if prefix else name)
        parts = [c(self.event_time).alias(self.event_time)]
        if self.created_time:
            parts.append(c(self.created_time).alias(self.created_time))
        parts += [c(n).alias(n) for n in self.feature_names]
        return F.struct(*parts)

    def usable(self, source: DataFrame) -> DataFrame:
        """Rows that can take part in a join: key and event time present."""
        return source.where(F.col(self.key).isNotNull() & F.col(self.event_time).isNotNull())


def _micros(col: Column) -> Column:
    return F.unix_micros(col)


DEFAULT_UNBOUNDED_BUCKET = timedelta(days=1)


def _bucketing(view: FeatureView, bucket: timedelta | None) -> tuple[int | None, int, int | None]:
    """``(ttl, width, k)`` in microseconds, where ``width * k == ttl``; without a TTL, ``ttl`` and
    ``k`` are ``None`` and every earlier bucket is in reach."""
    if view.ttl is None:
        width = int((bucket or DEFAULT_UNBOUNDED_BUCKET).total_seconds() * 1_000_000)
        if width <= 0:
            raise ValueError("bucket must be positive")
        return None, width, None
    ttl = int(view.ttl.total_seconds() * 1_000_000)
    if bucket is None:
        width = ttl // 24 if ttl % 24 == 0 else ttl
    else:
        width = int(bucket.total_seconds() * 1_000_000)
    if width <= 0 or ttl <= 0:
        raise ValueError("ttl and bucket must be positive")
    if ttl % width:
        raise ValueError("the bucket width must divide the ttl")
    return ttl, width, ttl // width


def _bucket_of(t: Column, width: int) -> Column:
    return F.floor(t / F.lit(width)).cast("bigint")


def _requests(entities: DataFrame, entity_key: str, entity_time: str, width: int) -> tuple[DataFrame, DataFrame]:
    """Valid entity rows as window members, and the rows with a NULL key or time."""
    cols = entities.columns
    valid = F.col(entity_key).isNotNull() & F.col(entity_time).isNotNull()
    ent = (entities.where(valid)
           .select(F.col(entity_key).alias(_KEY), _micros(F.col(entity_time)).alias(_TIME),
                   F.lit(1).alias(_SIDE), F.struct(*[F.col(c) for c in cols]).alias(_ENT))
           .withColumn(_BUCKET, _bucket_of(F.col(_TIME), width)))
    return ent, entities.where(~valid)


def _carry_in(summary: DataFrame, k: int | None, values: dict[str, Column], width: int) -> DataFrame:
    """For each ``(key, bucket)`` of ``summary`` flagged ``_probe`` (it holds requests): aggregates
    over the ``k`` buckets before it (all earlier buckets when ``k`` is ``None``), as a row placed one
    microsecond before the bucket starts. ``summary`` has one row per ``(key, bucket)``."""
    w = Window.partitionBy(_KEY).orderBy(_BUCKET).rangeBetween(
        Window.unboundedPreceding if k is None else -k, -1)
    rolled = summary.select(_KEY, _BUCKET, "_probe", *[agg.over(w).alias(name) for name, agg in values.items()])
    return (rolled.where(F.col("_probe"))
            .select(_KEY, _BUCKET, (F.col(_BUCKET) * F.lit(width) - F.lit(1)).alias(_TIME),
                    F.lit(0).alias(_SIDE), *values))


def as_of_winner(entities: DataFrame, features: DataFrame, view: FeatureView,
                 entity_key: str | None = None, entity_time: str | None = None,
                 bucket: timedelta | None = None, winner: str = "_winner") -> DataFrame:
    """Every entity row once (repeats kept), plus ``winner``: the rank struct of its newest qualifying
    feature row, or NULL when none qualifies or the entity's key or time is NULL."""
    entity_key = entity_key or view.key
    entity_time = entity_time or view.event_time
    ttl, width, k = _bucketing(view, bucket)
    ent, invalid = _requests(entities, entity_key, entity_time, width)
    feats = (view.usable(features)
             .select(F.col(view.key).alias(_KEY), _micros(F.col(view.event_time)).alias(_TIME),
                     F.lit(0).alias(_SIDE), view.rank().alias(_FEAT))
             .withColumn(_BUCKET, _bucket_of(F.col(_TIME), width)))
    matched = _running_best(ent, feats, [_FEAT], width, k)
    best = _within(F.col(_FEAT), view, ttl)
    return _with_unmatched(matched.select(f"{_ENT}.*", best.alias(winner)), invalid, [winner])


def _running_best(ent: DataFrame, events: DataFrame, names: list[str], width: int, k: int | None) -> DataFrame:
    """The requests with the greatest value so far of each of the ``names``, which are columns of ``events``.

    Values of earlier buckets come in through one carry-in row per bucket that holds requests.
    """
    # one row per (key, bucket): the bucket's tops and whether it holds requests, in one aggregate
    summary = (events.select(_KEY, _BUCKET, *names, F.lit(False).alias("_probe"))
               .unionByName(ent.select(_KEY, _BUCKET, F.lit(True).alias("_probe")), allowMissingColumns=True)
               .groupBy(_KEY, _BUCKET).agg(*[F.max(name).alias(name) for name in names], F.max("_probe").alias("_probe")))
    carry = (_carry_in(summary, k, {name: F.max(name) for name in names}, width)
             .where(" or ".join(f"{name} is not null" for name in names)))
    w = (Window.partitionBy(_KEY, _BUCKET).orderBy(_TIME, _SIDE)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.unionByName(carry).unionByName(ent, allowMissingColumns=True)
            .select(_ENT, _TIME, _SIDE, *[F.max(name).over(w).alias(name) for name in names])
            .where(F.col(_SIDE) == 1))


def _within(best: Column, view: FeatureView, ttl: int | None) -> Column:
    """The winner, or NULL if it is older than the TTL; then so is every other row."""
    if ttl is None:
        return best
    return F.when(_micros(best.getField(view.event_time)) >= F.col(_TIME) - F.lit(ttl), best)


def _with_unmatched(matched: DataFrame, invalid: DataFrame, winners: list[str]) -> DataFrame:
    """Add the requests with a NULL key or time, without winners."""
    for name in winners:
        invalid = invalid.withColumn(name, F.lit(None).cast(matched.schema[name].dataType))
    return matched.unionByName(invalid)


def as_of_winners(entities: DataFrame, features: DataFrame, view: FeatureView, effective: dict[str, Column],
                  entity_key: str | None = None, entity_time: str | None = None,
                  bucket: timedelta | None = None) -> DataFrame:
    """Like ``as_of_winner``, with several answers that differ in when a feature row takes effect.

    ``effective`` names each answer and gives the time from which on requests can see a row, never before its
    event time; the TTL still counts from the event time. All answers come from one pass: a feature row enters it
    once for each of its different times. A row that takes effect more than a TTL before a request is itself too
    old, so the buckets of one TTL are enough here, too.
    """
    entity_key, entity_time = entity_key or view.key, entity_time or view.event_time
    ttl, width, k = _bucketing(view, bucket)
    ent, invalid = _requests(entities, entity_key, entity_time, width)
    names = list(effective)
    times = F.array(*[F.greatest(_micros(time), _micros(F.col(view.event_time))) for time in effective.values()])
    rows = view.usable(features).select(F.col(view.key).alias(_KEY), view.rank().alias(_FEAT), times.alias("_times"))
    events = (rows.withColumn(_TIME, F.explode(F.array_distinct("_times")))
              .select(_KEY, _TIME, F.lit(0).alias(_SIDE), _bucket_of(F.col(_TIME), width).alias(_BUCKET),
                      *[F.when(F.col("_times")[place] == F.col(_TIME), F.col(_FEAT)).alias(name)
                        for place, name in enumerate(names)]))
    matched = _running_best(ent, events, names, width, k)
    return _with_unmatched(matched.select(f"{_ENT}.*", *[_within(F.col(name), view, ttl).alias(name) for name in names]), invalid, names)


def next_winner(entities: DataFrame, features: DataFrame, view: FeatureView, within: timedelta,
                entity_key: str | None = None, entity_time: str | None = None,
                bucket: timedelta | None = None, winner: str = "_next") -> DataFrame:
    """Every entity row once, plus ``winner``: the first feature row after its time, at most ``within`` later.

    Of feature rows with the same event time, the one with the greatest rank is meant. This is the as-of join with
    time reversed: the nearest row then has the greatest negative time, and a row at the entity's own time comes
    after it, so it is not seen.
    """
    entity_key, entity_time = entity_key or view.key, entity_time or view.event_time
    span, width, k = _bucketing(replace(view, ttl=within), bucket)
    ent, invalid = _requests(entities, entity_key, entity_time, width)
    back = lambda rows: rows.withColumn(_TIME, -F.col(_TIME)).withColumn(_BUCKET, _bucket_of(F.col(_TIME), width))
    events = back(view.usable(features)
                  .select(F.col(view.key).alias(_KEY), _micros(F.col(view.event_time)).alias(_TIME), F.lit(2).alias(_SIDE),
                          F.struct((-_micros(F.col(view.event_time))).alias("back"), view.rank().alias("row")).alias(_FEAT)))
    matched = _running_best(back(ent), events, [_FEAT], width, k)
    best = F.when(F.col(f"{_FEAT}.back") >= F.col(_TIME) - F.lit(span), F.col(f"{_FEAT}.row"))
    return _with_unmatched(matched.select(f"{_ENT}.*", best.alias(winner)), invalid, [winner])


def point_in_time_join(entities: DataFrame, features: DataFrame, view: FeatureView,
                       entity_key: str | None = None, entity_time: str | None = None,
                       bucket: timedelta | None = None, prefix: str = "") -> DataFrame:
    """Entity rows with the view's features as of each row's time (NULL when none qualifies).

    Output names are ``prefix + feature``; a clash with an entity column is an error.
    """
    out_names = [prefix + n for n in view.feature_names]
    clash = sorted(set(out_names) & set(entities.columns))
    if clash:
        raise ValueError(f"feature names clash with entity columns: {clash}")
    joined = as_of_winner(entities, features, view, entity_key, entity_time, bucket, "_winner")
    return joined.select(*entities.columns,
                         *[F.col(f"_winner.{n}").alias(prefix + n) for n in view.feature_names])


def window_candidate_counts(entities: DataFrame, features: DataFrame, view: FeatureView,
                            entity_key: str | None = None, entity_time: str | None = None,
                            bucket: timedelta | None = None) -> DataFrame:
    """Entity rows with ``candidates`` (feature rows inside the TTL window, repeats counted) and
    ``distinct_times`` (distinct event times among them).

    Feature rows are shuffled once, into their own buckets, and counted there. Those of one event time
    are an arrival ``+n`` at that time and an expiry ``-n`` one TTL later in the bucket of that instant
    (after requests of the same instant, since the window's lower bound is inclusive). Arrivals and
    expiries in buckets without requests are left out before the next shuffle. Each bucket that holds
    requests starts from a carry-in row: the totals of the ``k`` buckets before it, which are exactly
    the rows alive when it starts. A running sum at a request is then the count inside
    ``[t - ttl, t]``. Running frames are incremental, unlike sliding range frames, which Spark
    re-aggregates for every row.
    """
    entity_key = entity_key or view.key
    entity_time = entity_time or view.event_time
    ttl, width, k = _bucketing(view, bucket)
    ent, invalid = _requests(entities, entity_key, entity_time, width)
    # The bucket follows from the time and isn't shuffled. The join below leaves out NULL buckets; doing so here
    # lets Spark use one shuffle for the totals and the join.
    times = (view.usable(features)
             .select(F.col(view.key).alias(_KEY), _micros(F.col(view.event_time)).alias(_TIME))
             .repartition(_KEY, _bucket_of(F.col(_TIME), width))
             .withColumn(_BUCKET, _bucket_of(F.col(_TIME), width))
             .where(F.col(_BUCKET).isNotNull()))
    # one row per event time: its feature rows, and the rows and times of the bucket up to and with it
    in_bucket = Window.partitionBy(_KEY, _BUCKET).orderBy(_TIME)
    up_to = F.count(F.lit(1)).over(in_bucket)
    counts = (times.select(_KEY, _BUCKET, _TIME, (up_to - F.rank().over(in_bucket) + 1).alias("_n"), up_to.alias("_rows"),
                           F.dense_rank().over(in_bucket).cast("bigint").alias("_times"), F.lead(_TIME).over(in_bucket).alias("_next"))
              .where(F.col("_next").isNull() | (F.col("_next") > F.col(_TIME))))
    totals = counts.where(F.col("_next").isNull()).select(_KEY, _BUCKET, F.col("_rows").alias("_n"), F.col("_times").alias("_d"))
    asked = ent.select(_KEY, _BUCKET).distinct()
    summary = (totals.withColumn("_probe", F.lit(False))
               .unionByName(asked.withColumn("_probe", F.lit(True)), allowMissingColumns=True))
    carry = _carry_in(summary, k, {"_n": F.sum("_n"), "_d": F.sum("_d")}, width).where(F.col("_n").isNotNull())
    # rows arrive (side 0) in their own bucket and expire (side 2) k buckets later
    sides = [0] if ttl is None else [0, 2]
    later = F.when(F.col(_SIDE) == 2, F.lit(k)).otherwise(0).cast("bigint")
    needed = (asked.withColumn(_SIDE, F.explode(F.array(*[F.lit(side) for side in sides])))
              .withColumn(_BUCKET, F.col(_BUCKET) - later))
    sign = (F.lit(1) - F.col(_SIDE)).cast("bigint")
    moves = (counts.join(needed, [_KEY, _BUCKET])
             .select(_KEY, (F.col(_TIME) + later * F.lit(width)).alias(_TIME), _SIDE, (sign * F.col("_n")).alias("_n"),
                     sign.alias("_d"), (F.col(_BUCKET) + later).alias(_BUCKET))
             .unionByName(carry))
    w = (Window.partitionBy(_KEY, _BUCKET).orderBy(_TIME, _SIDE)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (moves.unionByName(ent, allowMissingColumns=True)
               .withColumn("candidates", F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint"))
               .withColumn("distinct_times", F.coalesce(F.sum("_d").over(w), F.lit(0)).cast("bigint"))
               .where(F.col(_SIDE) == 1)
               .select(f"{_ENT}.*", "candidates", "distinct_times"))
    unmatched = (invalid.withColumn("candidates", F.lit(0).cast("bigint"))
                 .withColumn("distinct_times", F.lit(0).cast("bigint")))
    return counted.unionByName(unmatched)
