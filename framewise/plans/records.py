"""Queries over the broker records of the frame topic, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.operators import frames as FR
from framewise.operators import messages as M
from framewise.sources.tables import frame_records


def decode_frame_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed frame messages of every record that decodes."""
    return M.decode_frame_records(frame_records(spark, folder))


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that do not decode, with the first failing check."""
    return M.quarantine_records(frame_records(spark, folder))


def dedupe_frame_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages without resent copies."""
    return M.dedupe_frame_records(frame_records(spark, folder))


def duplicate_frame_records(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that were sent more than once."""
    return M.duplicate_frame_records(frame_records(spark, folder))


def describe_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One description line per decoded message."""
    return M.describe_frames(frame_records(spark, folder))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages re-encoded as (key, value) records."""
    return M.encode_messages(M.decode_frame_records(frame_records(spark, folder)))


def message_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """How producers spell the movement field, per camera."""
    return M.message_field_census(frame_records(spark, folder))


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delay statistics per camera and UTC day."""
    return M.ingest_lag(frame_records(spark, folder))


def late_frame_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records a streaming consumer with no watermark delay would drop."""
    return M.late_frame_records(frame_records(spark, folder))


def camera_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera of the topic: records, rejects, time range, rates, runs and frame size."""
    parsed = M.index_records(frame_records(spark, folder))
    per = (parsed.groupBy("camera_id")
           .agg(F.count(F.lit(1)).alias("records"),
                F.count_if(F.col("reason").isNotNull()).alias("rejected"),
                F.min(F.when(F.col("reason").isNull(), F.col("event_time"))).alias("first_time"),
                F.max(F.when(F.col("reason").isNull(), F.col("event_time"))).alias("last_time"),
                F.min(F.when(F.col("reason").isNull(), F.col("frame_rate"))).alias("min_rate"),
                F.max(F.when(F.col("reason").isNull(), F.col("frame_rate"))).alias("max_rate"),
                F.count_distinct(F.when((F.col("reason").isNull()) & (F.col("frame_id") == 0),
                                        F.col("event_time"))).alias("runs")))
    sizes = (parsed.select("camera_id", FR.image_size(F.col("head"), F.col("payload_bytes")).alias("size"))
             .where(F.col("size").isNotNull())
             .groupBy("camera_id", "size.height", "size.width").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("camera_id")
             .agg(F.max(F.struct("n", "height", "width")).alias("best")))
    return (per.join(sizes, "camera_id", "left")
            .select("camera_id", "records", "rejected", "first_time", "last_time", "min_rate",
                    "max_rate", "runs", F.col("best.height").alias("height"),
                    F.col("best.width").alias("width")))


def write_frame_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Send the stored compressed-frame records as a stream and report what was sent or rejected."""
    from framewise.session import new_output_dir
    from framewise.streaming.runs import run_write_frame_stream

    return run_write_frame_stream(spark, f"{folder}/jpeg_records.parquet", new_output_dir(spark, "sent-frames"))
