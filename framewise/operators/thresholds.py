"""The pixel threshold that suits each camera, by the producers' own movement flags.

A frame counts as moving at every threshold below its largest change, so one
number per frame decides all thresholds at once. Between two such numbers
nothing changes, and the threshold nearest to the default stands for the stretch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

DEFAULT = 25


@pandas_udf(T.IntegerType())
def largest_difference(gray: pd.Series, background: pd.Series) -> pd.Series:
    """Largest difference of a pixel between two gray pictures of one size; 0 for pictures without pixels."""
    return pd.Series([int(np.abs(np.frombuffer(a, np.uint8).astype(np.int16) - np.frombuffer(b, np.uint8)).max(initial=0))
                      for a, b in zip(gray, background)], dtype="int32")


def best_thresholds(changes: DataFrame, default: int = DEFAULT) -> DataFrame:
    """Per camera the threshold with most frames whose flag agrees with their pixels.

    `changes` has camera_id, movement (the flag, not null) and largest, the
    largest change of a pixel from the background. Equal thresholds: the one
    nearest to `default`, then the smaller. Returns camera_id, frames,
    threshold, agreeing (frames at that threshold) and agreeing_default.
    """
    per = changes.groupBy("camera_id").agg(
        F.count("*").alias("frames"), F.count_if("movement").alias("moving"),
        F.count_if(F.col("movement") == (F.col("largest") > default)).alias("agreeing_default"))
    # At threshold t, frames with a largest change of up to t are still. A stretch begins at 0 in any case.
    gain = F.when(F.col("movement"), -1).otherwise(1)
    steps = changes.select("camera_id", F.col("largest").alias("low"), gain.alias("gain")) \
        .unionByName(per.select("camera_id", F.lit(0).alias("low"), F.lit(0).alias("gain"))) \
        .groupBy("camera_id", "low").agg(F.sum("gain").alias("gain"))
    by = Window.partitionBy("camera_id").orderBy("low")  # at most 256 rows
    high = F.coalesce(F.lead("low").over(by) - 1, F.lit(255))
    stretches = steps.select("camera_id", F.sum("gain").over(by).alias("gained"),
                             F.greatest("low", F.least(high, F.lit(default))).alias("threshold"))
    best = stretches.groupBy("camera_id").agg(F.max_by(
        F.struct("gained", "threshold"),
        F.struct("gained", -F.abs(F.col("threshold") - default), -F.col("threshold"))).alias("best"))
    return per.join(best, "camera_id").select(
        "camera_id", "frames", F.col("best.threshold").cast("int").alias("threshold"),
        (F.col("moving") + F.col("best.gained")).alias("agreeing"), "agreeing_default")
