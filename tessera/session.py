"""Session settings for running the jobs at scale.

The jobs run on whatever session they are given and leave its settings alone (the ``.npy`` ingest
only caps the Arrow batch size while it decodes files), so this is where the sizing lives: adaptive
execution with coalescing and skew-join splitting, a shuffle partition count derived from the input
volume so each reducer gets a few hundred megabytes, and file splits of half that size.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def recommended_settings(input_bytes: int, cores: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings for a cluster with ``cores`` task slots reading about ``input_bytes``.

    Shuffle partitions start at the larger of the input volume over 256 MB and twice the core count;
    adaptive execution then coalesces small ones and splits skewed join partitions. Broadcasts stay
    at Spark's measured-size threshold.
    """
    partitions = max(2 * cores, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    return settings


def build_session(app: str, settings: dict[str, str], master: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
