"""What tasks share: objects that Python workers keep between tasks, and small tables to join to large ones."""

from __future__ import annotations

from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_VALUES = 2_000_000


def share(spark: SparkSession, tool: Any) -> Broadcast:
    """Send ``tool`` to the executors with its class, which they need not have installed."""
    return spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(tool)})


def shared(sent: Broadcast) -> Any:
    """The object that :func:`share` sent; later tasks of a worker process get the same one."""
    held = sent.value
    if "tool" not in held:
        held["tool"] = cloudpickle.loads(held["pickled"])
    return held["tool"]


def lookup(table: DataFrame, values: str) -> DataFrame:
    """A written table to join to many rows, broadcast if its arrays ``values`` hold few values in all (16 MB).

    Joining by shuffle would move the other side, or send an array with every row of it.
    """
    total = table.agg(F.sum(F.size(values))).first()[0] or 0
    return F.broadcast(table) if total <= BROADCAST_VALUES else table
