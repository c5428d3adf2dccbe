"""Backgrounds from a camera's own frames: the exact median of each pixel.

Gray pictures are cut into pieces of `PIECE` pixels. Per camera, piece and hour
the values of each pixel are counted; counts of hours are merged to days, and
days to one count per piece, from which the median is read. No task holds more
than the frames of an hour or the counts of a piece, whatever a camera sends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 4096
COUNTS = "camera_id string, height int, width int, piece int, day long, hour long, frames long, seen binary, times binary"


def _group(rows: pd.DataFrame, frames: int, seen: np.ndarray, times: np.ndarray) -> pd.DataFrame:
    """One row of counts: `seen` holds pixel * 256 + value in ascending order, `times` how often."""
    first = rows.iloc[0]
    return pd.DataFrame([{**{c: first[c] for c in ("camera_id", "height", "width", "piece", "day", "hour")},
                          "frames": frames, "seen": seen.astype("<i4").tobytes(), "times": times.astype("<i8").tobytes()}])


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """Count the values of each pixel over the frames of an hour."""
    values = np.frombuffer(b"".join(rows["gray"]), np.uint8).reshape(len(rows), -1)
    seen, times = np.unique(values + np.arange(values.shape[1], dtype=np.int32) * 256, return_counts=True)
    return _group(rows, len(rows), seen, times)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up counts of the same piece."""
    seen, place = np.unique(np.frombuffer(b"".join(rows["seen"]), "<i4"), return_inverse=True)
    times = np.zeros(len(seen), np.int64)
    np.add.at(times, place, np.frombuffer(b"".join(rows["times"]), "<i8"))
    return _group(rows, int(rows["frames"].sum()), seen, times)


def _median(rows: pd.DataFrame) -> pd.DataFrame:
    """Per pixel the value at place ceil(n / 2) of its n values in ascending order."""
    merged = _merge(rows).iloc[0]
    seen, n = np.frombuffer(merged["seen"], "<i4"), merged["frames"]
    # Every pixel has n values, so those of pixel p end at (p + 1) * n.
    up_to = np.cumsum(np.frombuffer(merged["times"], "<i8"))
    middle = np.arange(up_to[-1] // n if len(up_to) else 0) * n + (n + 1) // 2
    data = (seen[np.searchsorted(up_to, middle)] & 255).astype(np.uint8).tobytes()
    return pd.DataFrame([{**{c: merged[c] for c in ("camera_id", "height", "width", "piece", "frames")}, "data": data}])


def usual_size(frames: DataFrame) -> DataFrame:
    """Those of `frames` (camera_id, height, width, …) in their camera's most frequent size, the larger one of equals."""
    sizes = frames.groupBy("camera_id", "height", "width").agg(F.count("*").alias("n")) \
        .groupBy("camera_id").agg(F.max(F.struct("n", "height", "width")).alias("usual"))
    return frames.join(sizes.select("camera_id", "usual.height", "usual.width"), ["camera_id", "height", "width"])


def median_backgrounds(frames: DataFrame) -> DataFrame:
    """One background per camera, as the background table keeps it, and the number of frames behind it.

    `frames` has camera_id, event_time, height, width and gray, at most one
    frame per camera and second and one size per camera. captured_at is the time
    of the latest frame.
    """
    hour = F.floor(F.unix_micros("event_time") / 3_600_000_000)
    last = F.greatest(F.ceil(F.octet_length("gray") / PIECE) - 1, F.lit(0)).cast("int")
    pieces = frames.select("camera_id", "height", "width", hour.alias("hour"), F.floor(hour / 24).alias("day"), "gray",
                           F.explode(F.sequence(F.lit(0), last)).alias("piece")) \
        .withColumn("gray", F.substring(F.col("gray"), F.col("piece") * PIECE + 1, F.lit(PIECE)))
    keys = ["camera_id", "height", "width", "piece"]
    median = pieces.groupBy(*keys, "day", "hour").applyInPandas(_count, COUNTS) \
        .groupBy(*keys, "day").applyInPandas(_merge, COUNTS) \
        .groupBy(*keys).applyInPandas(_median, "camera_id string, height int, width int, piece int, frames long, data binary")
    whole = median.groupBy("camera_id", "height", "width").agg(
        F.max("frames").alias("frames"), F.expr("listagg(data) within group (order by piece)").alias("data"))
    latest = frames.groupBy("camera_id").agg(F.max("event_time").alias("captured_at"))
    return whole.join(latest, "camera_id").select(
        "camera_id", "captured_at", "frames", F.struct("height", "width", F.lit(1).alias("nChannels"), "data").alias("background"))
