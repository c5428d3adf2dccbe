"""Objects in street frames: found by each camera's detectors, followed from frame to frame, counted per hour.

A detector is a window of weights. Where the weighted sum of the gray values
below it, plus its bias, is above 0, the window shows the object. Windows that
overlap by half or more show the same object, and the best of them is its box.

Frames are followed within stretches of time, so a busy camera is spread over
many tasks. Stretches share the frames around their border; an object whose box
is seen from both sides is one object.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from framewise.functions import pixels as P
from framewise.operators.frames import join_by_camera
from framewise.operators.linking import components
from framewise.sources.tables import saved

# Seconds of a stretch, and the longest time between two frames in which an object is followed.
STRETCH = 60
PAUSE = 2
BOXES = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()), *(T.StructField(c, T.IntegerType()) for c in ("x", "y", "width", "height")),
    T.StructField("score", T.LongType())]))


def best_windows(scores: np.ndarray, height: int, width: int) -> list[tuple[int, int, int]]:
    """(x, y, score) of windows above 0, best first, without those that half overlap a better one.

    Equal scores: the upper, then the left window comes first.
    """
    y, x = np.nonzero(scores > 0)
    order = np.argsort(-scores[y, x], kind="stable")
    y, x = y[order], x[order]
    found = []
    while len(y):
        found.append((int(x[0]), int(y[0]), int(scores[y[0], x[0]])))
        shared = np.maximum(height - abs(y - y[0]), 0) * np.maximum(width - abs(x - x[0]), 0)
        apart = 2 * shared < height * width
        y, x = y[apart], x[apart]
    return found


def window_scores(spectrum: np.ndarray, gray_shape: tuple[int, int], weights: np.ndarray, bias: int) -> np.ndarray:
    """Weighted sum plus bias at every position of the window in a gray picture, given by its Fourier transform."""
    sums = np.fft.irfft2(spectrum * np.conj(np.fft.rfft2(weights, gray_shape)), gray_shape)
    # Sums of whole numbers, so rounding makes them exact.
    valid = sums[:gray_shape[0] - weights.shape[0] + 1, :gray_shape[1] - weights.shape[1] + 1]
    return np.rint(valid).astype(np.int64) + bias


@pandas_udf(BOXES)
def _boxes(data: pd.Series, height: pd.Series, width: pd.Series, detectors: pd.Series) -> pd.Series:
    out = []
    for pixels, h, w, models in zip(data, height, width, detectors):
        gray = P.to_gray(np.frombuffer(pixels, np.uint8).reshape(h, w, 3))
        spectrum, boxes = np.fft.rfft2(gray), []
        for m in models if models is not None else ():
            if m["height"] <= h and m["width"] <= w:
                weights = np.asarray(m["weights"], np.float64).reshape(m["height"], m["width"])
                boxes += [{"label": m["label"], "x": x, "y": y, "width": m["width"], "height": m["height"], "score": score}
                          for x, y, score in best_windows(window_scores(spectrum, (h, w), weights, m["bias"]), *weights.shape)]
        out.append(boxes)
    return pd.Series(out, dtype=object)


def detect_objects(frames: DataFrame, detectors: DataFrame, broadcast_bytes: int | None = None) -> DataFrame:
    """frame_key, camera_id, event_time and `boxes` of every whole frame; frames without objects have none.

    Frames whose pixels don't fill their size are left out, as are detectors
    whose weights don't fill their window. Each box has label, x, y, width,
    height and score.
    """
    whole = (F.col("nChannels") == 3) & (F.col("height") > 0) & (F.col("width") > 0) \
        & (F.octet_length("data") == F.col("height").cast("long") * F.col("width") * 3)
    usable = detectors.where("label is not null and bias is not null and height > 0 and width > 0 "
                             "and size(weights) = height * width and not exists(weights, w -> w is null)")
    size = usable.select(F.sum(4 * F.size("weights") + 100)).first()[0] or 0
    models = usable.groupBy("camera_id").agg(F.sort_array(F.collect_list(
        F.struct("label", "detector_id", "height", "width", "bias", "weights"))).alias("detectors"))
    return join_by_camera(frames.where(whole), models, size, broadcast_bytes).select(
        "frame_key", "camera_id", "event_time", _boxes("data", "height", "width", "detectors").alias("boxes"))


def follow(frames: Iterable[tuple[int, int, list]]) -> list[tuple[str, str, int, str]]:
    """(box, label, time, object) of all boxes in consecutive frames; an object is named after one of its boxes.

    `frames` are (frame_key, microseconds, boxes) in order. Boxes of one label
    in neighbouring frames, at most PAUSE seconds apart, show the same object
    if they share a pixel.
    """
    parent, rows, before, last = {}, [], [], None

    def root(name: str) -> str:
        while parent[name] != name:
            parent[name] = name = parent[parent[name]]
        return name

    for key, time, boxes in frames:
        near = before if last is not None and time - last <= PAUSE * 1_000_000 else []
        now = [(f"{key}/{n}", b) for n, b in enumerate(boxes)]
        for name, b in now:
            parent[name] = name
            rows.append((name, b["label"], time))
            for other, a in near:
                if a["label"] == b["label"] and a["x"] < b["x"] + b["width"] and b["x"] < a["x"] + a["width"] \
                        and a["y"] < b["y"] + b["height"] and b["y"] < a["y"] + a["height"]:
                    parent[root(name)] = root(other)
        before, last = now, time
    return [(*row, root(row[0])) for row in rows]


def _follow_stretch(frames: pd.DataFrame) -> pd.DataFrame:
    frames = frames.sort_values(["time", "frame_key"])
    rows = pd.DataFrame(follow(zip(frames["frame_key"], frames["time"], frames["boxes"])),
                        columns=["box", "label", "time", "object"])
    return rows.assign(camera_id=frames["camera_id"].iat[0])


def count_objects(detected: DataFrame) -> DataFrame:
    """Objects per camera, hour of their first box, and label, with the seconds for which they were visible.

    `detected` has the rows of `detect_objects`. Frames without a time or a
    camera are left out. A frame that is stored twice adds no object.
    """
    time, second = F.col("time"), 1_000_000
    # The last frames of a stretch also open the next one.
    stretches = F.array_distinct(F.array(F.floor(time / (STRETCH * second)),
                                         F.floor((time + PAUSE * second) / (STRETCH * second))))
    seen = saved(
        detected.where("event_time is not null and camera_id is not null")
        .select("camera_id", "frame_key", F.unix_micros("event_time").alias("time"), "boxes")
        .withColumn("stretch", F.explode(stretches)).groupBy("camera_id", "stretch")
        .applyInPandas(_follow_stretch, "box string, label string, time long, object string, camera_id string"), "boxes")
    # A box seen from two stretches tells that its objects there are one.
    names = seen.groupBy("box").agg(F.min("object").alias("a"), F.max("object").alias("b")).where("a < b")
    roots = components(names.select("a", "b"), "objects").withColumnRenamed("id", "object")
    parts = seen.groupBy("camera_id", "label", "object").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    objects = parts.join(roots, "object", "left") \
        .groupBy("camera_id", "label", F.coalesce("root", "object").alias("object")) \
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return objects.groupBy("camera_id", F.timestamp_seconds(F.floor(F.col("first") / (3600 * second)) * 3600).alias("hour"), "label").agg(
        F.count("*").alias("objects"), (F.sum(F.col("last") - F.col("first")) / second).alias("visible_seconds"))
