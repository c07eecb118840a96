"""Session-level helpers: work folders, UTC instants and calendar days.

Jobs that write (tables, artifacts, models, checkpoints) put their files under the shared folder the
cluster names in ``spark.checkpoint.dir``. Each call takes a fresh sub-folder, so a job can run twice
in one session without touching the files of an earlier run, whose DataFrames may still be lazy.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. A local session without it gets a fresh temporary
    folder, which is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for one run of a job."""
    return f"{checkpoint_root(spark)}/tessera/{label}-{uuid.uuid4().hex[:12]}"


def parse_utc(text: str) -> datetime:
    """Parse an ISO-8601 instant such as ``2026-03-01T00:00:00Z`` as an aware UTC datetime."""
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(instant: datetime | str) -> int:
    """Microseconds since the epoch of an instant (an aware datetime or ISO text)."""
    if isinstance(instant, str):
        instant = parse_utc(instant)
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def utc_instant(instant: datetime | str) -> Column:
    """A ``TIMESTAMP`` literal for an instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(instant)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a folder holding one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
