"""A stored training set that follows its sources: new requests come in, late feature rows correct stored ones.

The set holds one row per request with the feature row that won its as-of join so far. What is known of the feature
source only grows, so a run never repeats that join: it compares the stored winner with the best of the rows written
since. Only requests with such a row within their time-to-live, and new requests, take part in a join.

All runs that are due share one pass. A feature row belongs to the run that first knew it, and each request is joined
once for each such run that can affect it; its winners in the order of the runs give its history. Each pass writes the
whole set to a new folder and then records its runs with that folder. A pass that stops before that leaves the earlier
set in place, and the next one does the same work again.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.context import MICROS_PER_SECOND, epoch_micros
from tessera.operators.online import end_position
from tessera.operators.point_in_time import FeatureView, as_of_winner

#: One row per run: its end in microseconds since the epoch and the folder of the set after it.
RUNS = "end long, folder string"


def utc_micros(end: datetime) -> int:
    return epoch_micros(end.replace(tzinfo=timezone.utc))


class TrainingSet:
    """The training set of one feature view, stored under ``path``; ``request`` names the key of its requests."""

    def __init__(self, spark: SparkSession, path: str, view: FeatureView, request: str = "request_id"):
        if view.ttl is None:
            raise ValueError("the view needs a time-to-live")
        self.spark, self.path, self.view, self.request = spark, path.rstrip("/"), view, request

    def latest_run(self) -> tuple[int, str] | None:
        """End and folder of the last run, or ``None`` before the first."""
        try:
            last = self.spark.read.schema(RUNS).parquet(f"{self.path}/runs").orderBy(F.desc("end")).first()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return tuple(last) if last else None

    def rows(self) -> DataFrame:
        """The set after the last run: the requests with their features and number of ``revisions``."""
        stored = self.spark.read.parquet(self.latest_run()[1])
        return stored.select(*[name for name in stored.columns if name not in ("winner", "revisions")],
                             *[F.col(f"winner.{name}").alias(name) for name in self.view.feature_names], "revisions")

    def advance(self, requests: DataFrame, source: DataFrame, ends: list[datetime]) -> int:
        """Do the runs that are due, of those with the given ends (UTC, ascending); returns their number."""
        last = self.latest_run()
        due = [end for end in ends if last is None or utc_micros(end) > last[0]]
        if due:
            folder = f"{self.path}/sets/{uuid.uuid4().hex[:12]}"
            self._refreshed(requests, source, last, due).write.parquet(folder)
            (self.spark.createDataFrame([(utc_micros(end), folder) for end in due], RUNS).coalesce(1)
             .write.mode("append").parquet(f"{self.path}/runs"))
        return len(due)

    def _refreshed(self, requests: DataFrame, source: DataFrame, last: tuple[int, str] | None, due: list[datetime]) -> DataFrame:
        view, time = self.view, F.col(self.view.event_time)
        due_by_now = lambda moment: F.unix_micros(moment) <= utc_micros(due[-1])
        written = F.coalesce(view.created_time, view.event_time) if view.created_time else time
        known = end_position(written, due)
        if last:
            known = F.when(F.unix_micros(written) <= last[0], -1).otherwise(known)
        rows = view.usable(source).where(due_by_now(written)).withColumn("_run", known)
        winner_type = rows.select(view.rank().alias("winner")).schema["winner"].dataType

        # Stored requests start from their winner, as of run -1; new ones without any, at the run that adds them.
        current = (requests.where(due_by_now(time)).dropDuplicates([self.request])
                   .select("*", end_position(time, due).alias("_run"), F.lit(None).cast(winner_type).alias("winner"), F.lit(0).alias("revisions")))
        if last:
            stored = self.spark.read.parquet(last[1])
            current = current.join(stored.select(self.request), self.request, "left_anti").unionByName(stored.withColumn("_run", F.lit(-1)))
        kept = [*requests.columns, "revisions"]

        found = self._winners(current, rows, winner_type).select(*kept, F.greatest("_run", "_known").alias("_run"), "winner")
        history = (current.select(*kept, "_run", "winner").unionByName(found)
                   .groupBy(*kept, "_run").agg(F.max("winner").alias("winner")))
        runs = Window.partitionBy(self.request).orderBy("_run")
        steps = history.withColumn("winner", F.max("winner").over(runs)).withColumn("_before", F.lag(F.struct("winner")).over(runs))
        changed = F.lit(False)
        for name in view.feature_names:
            changed = changed | ~F.col(f"winner.{name}").eqNullSafe(F.col(f"_before.winner.{name}"))
        return (steps.groupBy(*kept).agg(F.max("winner").alias("winner"), F.count_if(F.col("_before").isNotNull() & changed).alias("_changes"))
                .select(*requests.columns, "winner", (F.col("revisions") + F.col("_changes")).cast("int").alias("revisions")))

    def _winners(self, current: DataFrame, rows: DataFrame, winner_type: T.DataType) -> DataFrame:
        """The best feature row of each run (``_known``) for each request that it can affect.

        Stored requests skip the rows known before (run -1). Keys and spans of one time-to-live tell which runs
        have rows near a request.
        """
        view = self.view
        span = int(view.ttl.total_seconds() * MICROS_PER_SECOND)
        place = F.floor(F.unix_micros(view.event_time) / span)
        near = rows.select(view.key, place.alias("_span"), F.col("_run").alias("_known")).distinct()
        asked = (current.drop("winner").withColumn("_span", F.explode(F.array(place - 1, place)))
                 .join(near, [view.key, "_span"]).where("_run >= 0 or _known >= 0").drop("_span").distinct())
        slot = lambda run: F.struct(F.col(view.key).alias("key"), F.col(run).alias("run"))
        return as_of_winner(asked.withColumn("_slot", slot("_known")), rows.withColumn("_slot", slot("_run")),
                            replace(view, key="_slot"), winner="winner").where("winner is not null")
