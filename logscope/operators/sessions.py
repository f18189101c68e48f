"""Runs of neighbouring events of one key, such as a client's visits or a server's incidents.

Events are first reduced to slots as long as the allowed gap.  Events in one slot always
belong together, so only slots are put in order, and their number per key depends on the time
covered and not on traffic: a client that sends a third of all requests costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slot(ts: Column, gap_seconds: int) -> Column:
    """Number of the slot of ``gap_seconds`` that holds an instant (log times are whole seconds)."""
    return F.floor(F.unix_seconds(ts) / gap_seconds)


def joined_slots(slots: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Add ``run_start``, the first event time of the run that a slot belongs to.

    ``slots`` holds one row per key and slot with its first and last event time
    (``started_at``, ``ended_at``).  A run goes on while events are at most ``gap_seconds`` apart.
    """
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    apart = F.unix_seconds("started_at") - F.unix_seconds(F.lag("ended_at").over(in_order))
    first = F.when(F.coalesce(apart > gap_seconds, F.lit(True)), F.col("started_at"))
    return (slots.withColumn("_first", first)
            .withColumn("run_start", F.last("_first", ignorenulls=True).over(in_order)).drop("_first"))
