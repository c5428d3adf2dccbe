"""Frame jobs: raw payloads to images, gray and blur, motion against a background.

A raw payload is three big-endian unsigned 16-bit numbers (height, width,
channels) followed by height x width x channels bytes, row-major BGR.
Header parsing and validation are Spark SQL expressions; the per-pixel work
runs in Arrow-batched pandas UDFs that stack equally sized frames and
process them with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from framewise.functions import pixels as P
from framewise.session import bounded_batches

IMAGE_COLUMNS = ["height", "width", "nChannels", "data"]


def _u16(payload: Column, pos: int) -> Column:
    """Big-endian unsigned 16-bit number at 1-based byte position `pos`."""
    return F.conv(F.hex(F.substring(payload, pos, 2)), 16, 10).cast("int")


def raw_image(payload: Column) -> Column:
    """Struct(height, width, nChannels, data, error) read from a raw payload.

    error is 'bad_frame' when the payload is shorter than the header, the
    channel count is not 3 or the pixel bytes do not match the header.
    """
    n = F.octet_length(payload)
    h, w, c = _u16(payload, 1), _u16(payload, 3), _u16(payload, 5)
    ok = ((n >= 6) & (c == 3) & ((n - 6).cast("bigint") == h.cast("bigint") * w * c))
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        F.when(ok, h).alias("height"), F.when(ok, w).alias("width"),
        F.when(ok, c).alias("nChannels"),
        F.when(ok, F.substring(payload, 7, n - 6)).alias("data"),
        F.when(~ok, F.lit("bad_frame")).alias("error"))


def image_size(head: Column, payload_bytes: Column) -> Column:
    """Struct(height, width) of a raw payload, from its first six bytes and its length; null for a bad frame."""
    h, w, c = _u16(head, 1), _u16(head, 3), _u16(head, 5)
    ok = (payload_bytes >= 6) & (c == 3) & (payload_bytes - 6 == h.cast("bigint") * w * c)
    return F.when(ok, F.struct(h.alias("height"), w.alias("width")))


def raw_payload(height: Column, width: Column, channels: Column, data: Column) -> Column:
    """Raw payload: 6 header bytes (big-endian u16 height, width, channels) then pixels."""
    def be16(x: Column) -> Column:
        return F.unhex(F.lpad(F.hex(x.cast("bigint")), 4, "0"))
    return F.concat(be16(height), be16(width), be16(channels), data)


def decode_frames(decoded: DataFrame) -> DataFrame:
    """Decoded messages with their payload read as an image, or error 'bad_frame'."""
    bounded_batches(decoded.sparkSession)
    img = raw_image(F.col("payload"))
    return decoded.withColumn("_img", img).select(
        *[c for c in decoded.columns if c != "payload"],
        *[F.col("_img")[c].alias(c) for c in IMAGE_COLUMNS], F.col("_img.error").alias("error"))


# Pixels of a stack of frames, beyond a single frame. Each takes some 40 bytes while it is blurred.
STACK_PIXELS = 1 << 18


def _stacks(h: pd.Series, w: pd.Series, ok: np.ndarray) -> Iterator[tuple[tuple[int, int], list[int]]]:
    """Frame sizes with the positions of rows that have them and are flagged ok, a stack at a time."""
    groups: dict[tuple[int, int], list[int]] = {}
    for i in np.flatnonzero(ok):
        groups.setdefault((int(h.iat[i]), int(w.iat[i])), []).append(i)
    for (hh, ww), rows in groups.items():
        n = max(1, STACK_PIXELS // max(1, hh * ww))
        for k in range(0, len(rows), n):
            yield (hh, ww), rows[k:k + n]


def _bgr_stack(data: pd.Series, rows: list[int], hh: int, ww: int, c: int = 3) -> np.ndarray:
    buf = b"".join(bytes(data.iat[i]) for i in rows)
    return np.frombuffer(buf, dtype=np.uint8).reshape(len(rows), hh, ww, c)


def _gray_stack(data: pd.Series, rows: list[int], hh: int, ww: int) -> np.ndarray:
    buf = b"".join(bytes(data.iat[i]) for i in rows)
    return np.frombuffer(buf, dtype=np.uint8).reshape(len(rows), hh, ww)


def _gray_blur_udf(ksize: int):
    @pandas_udf(T.BinaryType())
    def gray_blur(data: pd.Series, h: pd.Series, w: pd.Series) -> pd.Series:
        out = [None] * len(data)
        ok = (data.notna() & h.notna() & w.notna()).to_numpy()
        for (hh, ww), rows in _stacks(h, w, ok):
            g = P.blur(P.to_gray(_bgr_stack(data, rows, hh, ww)), ksize)
            for j, i in enumerate(rows):
                out[i] = g[j].tobytes()
        return pd.Series(out, dtype=object)
    return gray_blur


def gray_blur(data: Column, height: Column, width: Column, ksize: int = 21) -> Column:
    """Gray, blurred image bytes of a BGR image column (ksize 1 skips the blur)."""
    return _gray_blur_udf(ksize)(data, height, width)


def preprocess_frames(images: DataFrame, ksize: int = 21) -> DataFrame:
    """Gray and blur every decodable frame; frames with an error are absent."""
    ok = images.where(F.col("error").isNull())
    return ok.select("partition", "offset", "height", "width",
                     gray_blur(F.col("data"), F.col("height"), F.col("width"), ksize).alias("gray"))


REGION_TYPE = T.ArrayType(T.StructType([
    T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType()),
    T.StructField("w", T.IntegerType()), T.StructField("h", T.IntegerType()),
    T.StructField("area", T.DoubleType())]))

MOTION_TYPE = T.StructType([
    T.StructField("changed_pixels", T.LongType()),
    T.StructField("regions", REGION_TYPE)])


def _motion_udf(threshold: int, ksize: int, min_area: float, with_regions: bool):
    @pandas_udf(MOTION_TYPE)
    def motion(data: pd.Series, h: pd.Series, w: pd.Series, bg: pd.Series,
               ok: pd.Series) -> pd.DataFrame:
        n = len(data)
        changed = [None] * n
        regs = [None] * n
        for (hh, ww), rows in _stacks(h, w, ok.fillna(False).to_numpy(dtype=bool)):
            g = P.blur(P.to_gray(_bgr_stack(data, rows, hh, ww)), ksize)
            b = _gray_stack(bg, rows, hh, ww)
            m = P.changed_mask(g, b, threshold)
            counts = m.reshape(len(rows), -1).sum(axis=1)
            for j, i in enumerate(rows):
                changed[i] = int(counts[j])
                if with_regions:
                    regs[i] = [dict(x=x, y=y, w=bw, h=bh, area=a)
                               for x, y, bw, bh, a in P.regions(m[j], min_area)] if counts[j] else []
        return pd.DataFrame({"changed_pixels": pd.Series(changed, dtype=object),
                             "regions": pd.Series(regs, dtype=object)})
    return motion


def background_columns(backgrounds: DataFrame) -> DataFrame:
    """Backgrounds flattened to camera_id, bg_* columns and a presence marker."""
    return backgrounds.select(
        "camera_id", F.col("background.height").alias("bg_height"),
        F.col("background.width").alias("bg_width"),
        F.col("background.nChannels").alias("bg_channels"),
        F.col("background.data").alias("bg_data"),
        F.lit(True).alias("bg_present"))


# Backgrounds of up to this size in all are broadcast.
BROADCAST_BYTES = 32 << 20
# Larger ones are repeated for so many parts of each camera's frames.
PARTS = 32


def join_by_camera(images: DataFrame, saved: DataFrame, size: int, broadcast_bytes: int | None = None) -> DataFrame:
    """Left join of frames with what is saved for their camera, `size` bytes in all.

    Up to `broadcast_bytes`, `saved` is broadcast. Beyond, each camera's frames
    are dealt over parts and its saved row is repeated for each part.
    """
    if size <= (BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes):
        return images.join(F.broadcast(saved), "camera_id", "left")
    narrow = [c for c, kind in images.dtypes if kind != "binary"]
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))
    return (images.withColumn("_part", F.pmod(F.xxhash64(*narrow), F.lit(PARTS)))
            .join(saved.withColumn("_part", parts), ["camera_id", "_part"], "left").drop("_part"))


def attach_background(images: DataFrame, backgrounds: DataFrame,
                      broadcast_bytes: int | None = None) -> DataFrame:
    """Pair each frame with its camera's background and tell whether it fits.

    A left join on the exact camera id. The backgrounds are measured first: up
    to `broadcast_bytes` they are broadcast, so no pixels of frames are moved.
    Beyond, each camera's frames are dealt over parts and its background is
    repeated for each part, so no task gets all frames of a busy camera.
    """
    saved = background_columns(backgrounds)
    size = saved.select(F.sum(F.coalesce(F.octet_length("bg_data"), F.lit(0)) + 100)).first()[0] or 0
    j = join_by_camera(images, saved, size, broadcast_bytes)
    fits = (F.col("error").isNull() & F.col("bg_present").isNotNull()
            & (F.col("bg_channels") == 1) & (F.col("bg_height") == F.col("height"))
            & (F.col("bg_width") == F.col("width"))
            & (F.octet_length("bg_data").cast("bigint")
               == F.col("height").cast("bigint") * F.col("width")))
    return j.withColumn("fits", F.coalesce(fits, F.lit(False)))


def detect_motion(images: DataFrame, backgrounds: DataFrame, threshold: int = 25,
                  ksize: int = 21, min_area: float = 500.0, with_regions: bool = False) -> DataFrame:
    """Changed pixels and movement per frame, compared with the camera's background.

    error is 'bad_frame' from decoding, else 'no_background' when the camera
    has no background, else 'background_size' when it does not fit the frame.
    The message's own flag, when the input has one, is kept as `flag`. With
    `with_regions` a `regions` array of the kept shapes is added.
    """
    j = attach_background(images, backgrounds)
    error = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(F.col("bg_present").isNull(), F.lit("no_background"))
             .when(~F.col("fits"), F.lit("background_size")))
    j = j.withColumn("motion_error", error)
    m = _motion_udf(threshold, ksize, min_area, with_regions)(
        F.col("data"), F.col("height"), F.col("width"), F.col("bg_data"),
        F.col("motion_error").isNull())
    j = j.withColumn("_m", m)
    keep = [c for c in images.columns if c not in IMAGE_COLUMNS and c not in ("error", "movement")]
    out = [*keep]
    if "movement" in images.columns:
        out.append(F.col("movement").alias("flag"))
    out += [F.col("_m.changed_pixels").alias("changed_pixels"),
            (F.col("_m.changed_pixels") > 0).alias("movement"),
            F.col("motion_error").alias("error")]
    if with_regions:
        out += [F.col("_m.regions").alias("regions"), "height", "width"]
    return j.select(*out)


def motion_regions(detections: DataFrame) -> DataFrame:
    """One row per kept region of each frame: box, area and the frame's size."""
    return (detections.where(F.col("error").isNull())
            .select("partition", "offset", "camera_id", "event_time", "height", "width",
                    F.inline("regions")))


def _annotate_udf(thickness: int):
    @pandas_udf(T.BinaryType())
    def annotate(data: pd.Series, h: pd.Series, w: pd.Series, regs: pd.Series) -> pd.Series:
        out = [None] * len(data)
        for i in range(len(data)):
            if data.iat[i] is None or regs.iat[i] is None or pd.isna(h.iat[i]):
                continue
            img = np.frombuffer(bytes(data.iat[i]), dtype=np.uint8).reshape(
                int(h.iat[i]), int(w.iat[i]), 3)
            boxes = [(r["x"], r["y"], r["w"], r["h"]) for r in regs.iat[i]]
            out[i] = P.draw_boxes(img, boxes, thickness=thickness).tobytes() if boxes else bytes(data.iat[i])
        return pd.Series(out, dtype=object)
    return annotate


def annotate_frames(images: DataFrame, backgrounds: DataFrame, threshold: int = 25,
                    ksize: int = 21, min_area: float = 500.0, thickness: int = 2) -> DataFrame:
    """Frames with a green box drawn around each kept moving region."""
    det = detect_motion(images.withColumn("_pixels", F.col("data")), backgrounds,
                        threshold, ksize, min_area, with_regions=True)
    det = det.where(F.col("error").isNull())
    drawn = _annotate_udf(thickness)(F.col("_pixels"), F.col("height"), F.col("width"),
                                     F.col("regions"))
    return det.select("partition", "offset", "camera_id", "event_time", "height", "width",
                      F.lit(3).alias("nChannels"), F.size("regions").alias("boxes"),
                      drawn.alias("annotated"))
