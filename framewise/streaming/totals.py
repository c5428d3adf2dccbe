"""Running totals of a stream that survive a crash.

Spark reports a micro-batch after it was committed, so a run that is killed in
between never sees the report. These totals are counted from the rows instead
and written batch by batch; a batch that is repeated counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.streaming.batches import BatchTable

KEPT = 10
RECEIVED = "events_received long"
LATENESS = "rows long, late long, latest long"


def received(spark: SparkSession, out: str) -> BatchTable:
    """Moving sampled frames so far."""
    return BatchTable(spark, f"{out}/totals/received", RECEIVED, KEPT)


def lateness(spark: SparkSession, out: str) -> BatchTable:
    """Frames so far, those that came too late for their second, and the latest event time in microseconds."""
    return BatchTable(spark, f"{out}/totals/lateness", LATENESS, KEPT)


def count_received(table: BatchTable) -> Callable[[DataFrame, int], None]:
    """Adds up the moving frames of each micro-batch of samples."""
    def add(sampled: DataFrame, batch: int) -> None:
        moving = sampled.select(F.when(F.col("movement"), 1).otherwise(0).cast("long").alias("events_received"))
        table.write(table.latest(before=batch).unionByName(moving)
                    .agg(F.coalesce(F.sum("events_received"), F.lit(0)).alias("events_received")), batch)

    return add


def count_late(table: BatchTable, delay: str) -> Callable[[DataFrame, int], None]:
    """Adds up the frames of each micro-batch whose second the watermark had passed when they were read.

    The watermark is the latest event time of all batches before, less `delay`.
    Spark drops such frames, except where it still goes by the watermark of the
    batch before, as it does while it works off a backlog.
    """
    def add(frames: DataFrame, batch: int) -> None:
        last = table.latest(before=batch).first()
        rows, late, latest = last or (0, 0, None)
        time = F.unix_micros("event_time")
        second_ends = (F.floor(time / 1_000_000) + 1) * 1_000_000
        mark = F.unix_micros(F.timestamp_micros(F.lit(latest).cast("long")) - F.expr(f"interval {delay}"))
        table.write(frames.where("event_time is not null").agg(
            (F.count("*") + rows).alias("rows"), (F.count_if(second_ends <= mark) + late).alias("late"),
            F.greatest(F.max(time), F.lit(latest).cast("long")).alias("latest")), batch)

    return add
