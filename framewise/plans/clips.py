"""Queries and the producer job over stored raw clips, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.operators import clips as C
from framewise.operators import frames as FR
from framewise.operators import messages as M
from framewise.operators import sessions as S
from framewise.operators.sampling import sample_latest
from framewise.session import new_output_dir
from framewise.sources.background_store import save_backgrounds
from framewise.sources.tables import backgrounds, clips


def extract_clip_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One row per whole frame of every clip."""
    return C.extract_clip_frames(clips(spark, folder))


def clip_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Frame count, duration and frame interval of every clip."""
    return C.clip_catalog(clips(spark, folder))


def clip_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Clips that cannot be published as they are, and repeated uploads."""
    return C.clip_validation(clips(spark, folder))


def resize_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Every clip frame halved in both dimensions."""
    return C.resize_frames(C.extract_clip_frames(clips(spark, folder)))


def encode_frame_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every clip frame as a raw payload: 6 header bytes and the pixels."""
    f = C.extract_clip_frames(clips(spark, folder))
    return f.select("path", "frame_id",
                    FR.raw_payload(F.col("height"), F.col("width"), F.col("nChannels"),
                                   F.col("pixels")).alias("payload"))


def build_backgrounds(spark: SparkSession, folder: str) -> DataFrame:
    """Gray, blurred background per camera from its earliest clip, saved as a table."""
    path = new_output_dir(spark, "build_backgrounds") + "/backgrounds"
    save_backgrounds(C.captured_backgrounds(clips(spark, folder)), path)
    return spark.read.parquet(path).select("camera_id", "background.*")


def halved_clip_frames(c: DataFrame) -> DataFrame:
    """Clip frames halved, with the image columns the pixel jobs expect."""
    f = C.extract_clip_frames(c)
    return f.select("path", "camera_id", "frame_id", "event_time", "frame_rate",
                    (F.col("height") / 2).cast("int").alias("height"),
                    (F.col("width") / 2).cast("int").alias("width"), "nChannels",
                    C.halve_frame(F.col("pixels"), F.col("height"), F.col("width"),
                                  F.col("nChannels")).alias("data"))


def clip_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Until-still sessions from clip pixels against the saved backgrounds."""
    f = C.extract_clip_frames(clips(spark, folder)).where(F.col("event_time").isNotNull())
    # Sample before halving: greatest (event_time, frame_id), then least path.
    order = [-F.unix_micros("event_time"), -F.col("frame_id"), F.col("path")]
    s = sample_latest(f, order, pick="min").drop("window_start")
    half = s.select("path", "camera_id", "frame_id", "event_time",
                    (F.col("height") / 2).cast("int").alias("height"),
                    (F.col("width") / 2).cast("int").alias("width"), "nChannels",
                    C.halve_frame(F.col("pixels"), F.col("height"), F.col("width"),
                                  F.col("nChannels")).alias("data"),
                    F.lit(None).cast("string").alias("error"))
    det = FR.detect_motion(half, backgrounds(spark, folder))
    usable = det.where(F.col("error").isNull())
    return S.sessionize_until_still(usable, 30, policy="until_still")


def clip_messages(c: DataFrame) -> DataFrame:
    """Every frame of the clips as a half-size frame message: path, frame_id, key, value."""
    half = halved_clip_frames(c)
    payload = FR.raw_payload(F.col("height"), F.col("width"), F.col("nChannels"), F.col("data"))
    return M.encode_messages(half.select("path", "camera_id", "frame_id", "event_time", "frame_rate", payload.alias("payload"),
                                         F.lit(None).cast("boolean").alias("movement")), id_cols=("path", "frame_id"))


def publish(c: DataFrame, out: str, max_bytes: int = M.MAX_RECORD_BYTES) -> tuple[DataFrame, DataFrame]:
    """Publish clips as half-size raw frames; returns the sent records and the saved backgrounds.

    Below `out` it writes the records shaped like the frame topic, in the part
    `status=sent` of `records`; those over `max_bytes` in the part
    `status=oversize`; clips without a usable frame rate; and one background per
    camera, which motion detection reads.
    """
    spark = c.sparkSession
    c.where(~C.usable_rate()).select("path", "camera_id", "frame_rate") \
        .write.parquet(f"{out}/unusable_clips")
    records = clip_messages(c.where(C.usable_rate())) \
        .withColumn("status", F.when(F.octet_length("value") > max_bytes, "oversize").otherwise("sent"))
    records.write.partitionBy("status").parquet(f"{out}/records")
    save_backgrounds(C.captured_backgrounds(c), f"{out}/backgrounds")
    sent = spark.read.schema(records.schema).parquet(f"{out}/records").where("status = 'sent'").drop("status")
    return sent, spark.read.parquet(f"{out}/backgrounds")


def publish_clip_frames(spark: SparkSession, folder: str) -> DataFrame:
    """The producer job: clips published as JSON frame messages, with each camera's background saved."""
    return publish(clips(spark, folder), new_output_dir(spark, "publish_clip_frames"))[0]


def monitor_clips(spark: SparkSession, folder: str) -> DataFrame:
    """Producer and consumer in one job: publish clips, then find motion sessions in the messages.

    Movement is detected from pixels against the backgrounds that publishing
    saved. Where frames of a camera are equal in time and id, the one with the
    greater payload is taken.
    """
    out = new_output_dir(spark, "monitor_clips")
    sent, saved = publish(clips(spark, folder), out)
    frames = M.parse_records(sent.select("key", "value")).where(F.col("reason").isNull()) \
        .select("camera_id", "event_time", "frame_id", "payload")
    sampled = sample_latest(frames, [F.col("event_time"), F.col("frame_id"), F.col("payload")]).drop("window_start")
    FR.detect_motion(FR.decode_frames(sampled), saved).write.parquet(f"{out}/detections")
    usable = spark.read.parquet(f"{out}/detections").where(F.col("error").isNull())
    S.sessionize_until_still(usable, 30, policy="until_still").write.parquet(f"{out}/sessions")
    return spark.read.parquet(f"{out}/sessions")
