"""Objects for tasks on machines that don't have this package.

Functions of the package travel with the tasks, but Spark writes the class of a broadcast object by name only. Here
the object is packed together with its class first, and each task unpacks it.
"""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: Any) -> Broadcast:
    """A broadcast variable whose content ``received`` turns back into ``value``."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def received(shared: Broadcast) -> Any:
    return pickle.loads(shared.value)
