"""Latest frame per camera and tumbling event-time window.

Both consumers analyse at most one frame per camera and second: the frame
with the greatest event time in each one-second window. Sampling is a
plain grouped aggregate, so Spark combines partial maxima on the map side
before the shuffle, and a hot camera is spread over all its windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_rank(flag: Column) -> Column:
    """Orders a nullable flag as true > false > null."""
    return F.when(flag, F.lit(2)).when(~flag, F.lit(1)).otherwise(F.lit(0))


def camera_frame_order(df: DataFrame) -> list[Column]:
    """Tie rule for edge-device frames: event time, frame id, flag, frame rate."""
    return [F.col("event_time"), F.col("frame_id"), flag_rank(F.col("movement")),
            F.col("frame_rate").isNotNull(), F.coalesce(F.col("frame_rate"), F.lit(0.0))]


def record_order(df: DataFrame) -> list[Column]:
    """Tie rule for decoded broker records: event time, frame id, partition, offset."""
    return [F.col("event_time"), F.col("frame_id"), F.col("partition"), F.col("offset")]


def sample_latest(frames: DataFrame, order: Sequence[Column] | None = None,
                  interval_seconds: int = 1, key: str = "camera_id",
                  time_col: str = "event_time", pick: str = "max",
                  keep_window_time: bool = False) -> DataFrame:
    """Keep the latest frame of each `key` in every tumbling window.

    `order` lists the expressions compared to choose the latest frame (the
    greatest wins, compared left to right); the default is the edge-device
    rule. Rows with a null event time are ignored and empty windows give
    nothing. The output has `key`, `window_start` and the chosen row's other
    columns. With pick="min" the least `order` wins instead. Works unchanged
    on a watermarked stream; there `keep_window_time` adds `sample_time`,
    window_time(window), the column that carries event time to a downstream
    stateful operator.
    """
    if order is None:
        order = camera_frame_order(frames)
    payload_cols = [c for c in frames.columns if c != key]
    packed = F.struct(
        *[o.alias(f"k{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in payload_cols]).alias("row"),
    )
    win = F.window(F.col(time_col), f"{int(interval_seconds)} seconds")
    sampled = (frames.where(F.col(time_col).isNotNull())
               .groupBy(F.col(key), win.alias("w"))
               .agg((F.min if pick == "min" else F.max)(packed).alias("m")))
    extra = [F.window_time("w").alias("sample_time")] if keep_window_time else []
    return sampled.select(F.col(key), F.col("w.start").alias("window_start"),
                          *[F.col("m.row")[c].alias(c) for c in payload_cols], *extra)


def sample_camera_frames(camera_frames: DataFrame, interval_seconds: int = 1) -> DataFrame:
    """sample_latest over edge-device frames with the contract's column order."""
    s = sample_latest(camera_frames, camera_frame_order(camera_frames), interval_seconds)
    return s.select("camera_id", "window_start", "frame_id", "event_time", "frame_rate", "movement")
