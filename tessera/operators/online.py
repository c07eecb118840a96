"""Latest-value ("online") feature tables: one current row per key, advanced incrementally.

The winner of a key is the ``max`` of the view's rank struct, so computing it is a grouped aggregate
with map-side combining: a key that holds a third of all rows is reduced on every mapper before the
shuffle, and no window, sort or per-key buffer is needed.

The store keeps two Parquet datasets under its folder:

- ``rows``: each run appends the winners of its time slice, stamped with ``materialized_to``. Readers
  take the highest-ranked row per key, so a stored row is replaced only by a higher-ranked one, and
  applying the same run twice changes nothing. Appending never rewrites old files, so a run costs the
  size of its slice, not of the table; ``compact`` folds the history into one row per key.
- ``runs``: one row per run with its kind, start and end. The next incremental run starts at the
  greatest recorded end of an incremental run, which is how a stopped job resumes. Backfills are
  recorded too, but never move that mark.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.context import parse_utc, utc_instant
from tessera.operators.point_in_time import FeatureView

INCREMENTAL = "incremental"
BACKFILL = "backfill"

_RUNS_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.TimestampType()),
    T.StructField("end", T.TimestampType()),
])


def latest_per_key(source: DataFrame, view: FeatureView, start: datetime | str | None = None,
                   end: datetime | str | None = None, written_by_end: bool = False) -> DataFrame:
    """The winning row per key among rows with ``start <= event_time <= end`` (either bound optional).

    With ``written_by_end`` only rows already written at ``end`` count; a row without a created time
    counts as written at its event time.
    """
    rows = view.usable(source)
    ts = F.col(view.event_time)
    if start is not None:
        rows = rows.where(ts >= _instant(start))
    if end is not None:
        rows = rows.where(ts <= _instant(end))
        if written_by_end and view.created_time:
            rows = rows.where(F.coalesce(F.col(view.created_time), ts) <= _instant(end))
    return unpack_top(rows.groupBy(view.key).agg(F.max(view.rank()).alias("_top")), view)


def _instant(value: datetime | str) -> Column:
    return utc_instant(parse_utc(value) if isinstance(value, str) else value)


def unpack_top(top: DataFrame, view: FeatureView, extra: tuple[str, ...] = ()) -> DataFrame:
    names = [view.event_time] + ([view.created_time] if view.created_time else []) + view.feature_names
    return top.select(view.key, *[F.col(f"_top.{n}").alias(n) for n in names], *extra)


class OnlineStore:
    """A latest-value table for one feature view, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, view: FeatureView):
        self.spark = spark
        self.path = path.rstrip("/")
        self.view = view

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows"

    @property
    def runs_path(self) -> str:
        return f"{self.path}/runs"

    def _runs(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_RUNS_SCHEMA).parquet(self.runs_path)
        except Exception as err:  # a store without runs yet has no folder
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def recorded_end(self) -> datetime | None:
        """End of the latest incremental run, or ``None`` before the first run."""
        runs = self._runs()
        if runs is None:
            return None
        row = runs.where(F.col("kind") == INCREMENTAL).agg(F.max(F.unix_micros("end")).alias("e")).first()
        if row is None or row["e"] is None:
            return None
        return datetime(1970, 1, 1) + timedelta(microseconds=row["e"])

    def materialize(self, source: DataFrame, end: datetime | str, start: datetime | str | None = None,
                    as_arrived: bool = False) -> tuple[datetime | None, datetime]:
        """One run over ``[start, end]`` on the event time, upserting each key's winner.

        Without ``start`` the run continues from the recorded end; the very first run starts one TTL
        before ``end`` (unbounded without a TTL). An explicit ``start`` is a backfill: it reads the
        given range and leaves the recorded end alone. ``as_arrived`` keeps only rows already written
        at ``end``, as a store fed live would have seen them.
        """
        end_dt = _naive_utc(end)
        kind = INCREMENTAL
        if start is not None:
            start_dt, kind = _naive_utc(start), BACKFILL
        else:
            start_dt = self.recorded_end()
            if start_dt is None and self.view.ttl is not None:
                start_dt = end_dt - self.view.ttl
        self._run(source, kind, start_dt, end_dt, as_arrived)
        return start_dt, end_dt

    def _run(self, source: DataFrame, kind: str, start_dt: datetime | None, end_dt: datetime,
             as_arrived: bool) -> None:
        winners = latest_per_key(source, self.view, _aware(start_dt) if start_dt else None,
                                 _aware(end_dt), written_by_end=as_arrived)
        winners.withColumn("materialized_to", utc_instant(_aware(end_dt))) \
            .write.mode("append").parquet(self.rows_path)
        start_col = utc_instant(_aware(start_dt)) if start_dt else F.lit(None).cast("timestamp")
        run = self.spark.range(1).select(F.lit(kind).alias("kind"), start_col.alias("start"),
                                         utc_instant(_aware(end_dt)).alias("end"))
        run.coalesce(1).write.mode("append").parquet(self.runs_path)

    def advance(self, source: DataFrame, ends: list[datetime | str], as_arrived: bool = False,
                together: bool = True, runs_per_pass: int = 128) -> int:
        """Incremental runs for each end in order, resuming after the recorded end.

        Ends at or before the recorded end were already run and are skipped, so calling this again
        after a stop continues where the last completed run ended. Returns the number of runs made.

        With ``together`` the pending runs are computed in one pass: each source row is assigned to
        the run (or, on a boundary instant, the two runs) whose slice holds it, and winners are taken
        per run and key. Every run still sees only its own slice and is recorded with its own end,
        so the stored rows equal those of running them one by one, at the cost of one scan and one
        shuffle instead of one per run. The runs' winners are committed before their ends are
        recorded; a stop in between repeats them on resume, which changes nothing. At most
        ``runs_per_pass`` runs share a pass, which bounds the per-row work of finding a row's runs.
        """
        previous = self.recorded_end()
        pending: list[tuple[datetime | None, datetime]] = []
        for end in ends:
            end_dt = _naive_utc(end)
            if previous is not None and end_dt <= previous:
                continue
            start_dt = previous if previous is not None else (
                end_dt - self.view.ttl if self.view.ttl is not None else None)
            pending.append((start_dt, end_dt))
            previous = end_dt
        if not pending:
            return 0
        if not together:
            for start_dt, end_dt in pending:
                self._run(source, INCREMENTAL, start_dt, end_dt, as_arrived)
            return len(pending)
        for first in range(0, len(pending), runs_per_pass):
            self._run_many(source, pending[first:first + runs_per_pass], as_arrived)
        return len(pending)

    def _run_many(self, source: DataFrame, runs: list[tuple[datetime | None, datetime]],
                  as_arrived: bool) -> None:
        view = self.view
        ts = F.col(view.event_time)
        written = F.coalesce(F.col(view.created_time), ts) if (as_arrived and view.created_time) else None
        slices = F.array(*[F.struct(utc_instant(_aware(s)).alias("s") if s else F.lit(None).cast("timestamp").alias("s"),
                                    utc_instant(_aware(e)).alias("e")) for s, e in runs])

        def holds(run: Column) -> Column:
            cond = (run["s"].isNull() | (ts >= run["s"])) & (ts <= run["e"])
            return cond & (written <= run["e"]) if written is not None else cond

        lowest = min((s for s, _ in runs if s is not None), default=None)
        rows = view.usable(source).where(ts <= utc_instant(_aware(runs[-1][1])))
        if lowest is not None and all(s is not None for s, _ in runs):
            rows = rows.where(ts >= utc_instant(_aware(lowest)))
        # a row lies in the first run that ends at or after it and, on the boundary instant, in the next
        first = end_position(ts, [e for _, e in runs])
        near = F.array(F.get(slices, first), F.get(slices, first + F.lit(1)))
        winners = (rows.withColumn("_run", F.explode(F.filter(near, holds)))
                   .groupBy(F.col("_run.e").alias("materialized_to"), view.key)
                   .agg(F.max(view.rank()).alias("_top")))
        unpack_top(winners, view, ("materialized_to",)).write.mode("append").parquet(self.rows_path)
        log = (self.spark.range(len(runs))
               .select(F.lit(INCREMENTAL).alias("kind"),
                       F.element_at(slices, (F.col("id") + 1).cast("int")).alias("_r"))
               .select("kind", F.col("_r.s").alias("start"), F.col("_r.e").alias("end")))
        log.coalesce(1).write.mode("append").parquet(self.runs_path)

    def table(self) -> DataFrame:
        """The current table: one row per key, its highest-ranked stored row."""
        return self._current(self.spark.read.parquet(self.rows_path))

    def _current(self, stored: DataFrame) -> DataFrame:
        return unpack_top(stored.groupBy(self.view.key).agg(F.max(self.view.rank()).alias("_top")), self.view)

    def lookup(self, keys: DataFrame, key: str | None = None) -> DataFrame:
        """Current features for each distinct non-NULL key; unknown keys get NULL features.

        The TTL is not applied again: the store holds what the runs materialized.
        """
        key = key or self.view.key
        wanted = keys.select(F.col(key).alias(self.view.key)).where(F.col(self.view.key).isNotNull()).distinct()
        stored = self.spark.read.parquet(self.rows_path).join(wanted, self.view.key, "left_semi")
        current = self._current(stored).select(self.view.key, *self.view.feature_names)
        return wanted.join(current, self.view.key, "left")

    def compact(self, target: str) -> "OnlineStore":
        """Write the current table, one row per key, as a new store at ``target`` (which must not
        exist yet) with the same runs."""
        other = OnlineStore(self.spark, target, self.view)
        self.table().withColumn("materialized_to", F.lit(None).cast("timestamp")) \
            .write.parquet(other.rows_path)
        runs = self._runs()
        if runs is not None:
            runs.write.parquet(other.runs_path)
        return other


def end_position(ts: Column, ends: list[datetime], first: int = 0) -> Column:
    """The position of the first of the ascending ends at or after ``ts``, by halving the list."""
    if len(ends) == 1:
        return F.lit(first)
    half = len(ends) // 2
    return (F.when(ts <= utc_instant(_aware(ends[half - 1])), end_position(ts, ends[:half], first))
            .otherwise(end_position(ts, ends[half:], first + half)))


def _naive_utc(value: datetime | str) -> datetime:
    """A naive datetime holding the UTC wall-clock time of an instant."""
    value = parse_utc(value) if isinstance(value, str) else value
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _aware(value: datetime) -> datetime:
    return value.replace(tzinfo=timezone.utc)


def daily_ends(first_end: datetime | str, last_end: datetime | str) -> list[datetime]:
    """Run ends one day apart from ``first_end`` to ``last_end`` inclusive."""
    first, last = _naive_utc(first_end), _naive_utc(last_end)
    out = []
    while first <= last:
        out.append(first)
        first += timedelta(days=1)
    return out
