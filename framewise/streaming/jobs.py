"""Structured Streaming jobs over the frame topic and the edge-device frame feed.

Sources are either Kafka (`format("kafka")`) or a folder of files with the
same columns, read one file per micro-batch. Every job appends to file
sinks with a checkpoint, so a restart resumes after the last committed
micro-batch without losing or repeating rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from framewise.operators import frames as FR
from framewise.operators import messages as M
from framewise.operators.sampling import camera_frame_order, record_order, sample_latest
from framewise.session import STATE_STORE_CONF
from framewise.streaming.sessionizer import sessionize_stream

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType())])

CAMERA_FRAME_SCHEMA = T.StructType([
    T.StructField("camera_id", T.StringType()), T.StructField("frame_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("frame_rate", T.DoubleType()),
    T.StructField("movement", T.BooleanType())])


# ---------------------------------------------------------------------------
# Sources and sinks
# ---------------------------------------------------------------------------

def read_frame_stream(spark: SparkSession, topic: str = "camera-frames",
                      servers: str | None = None, group_prefix: str = "framewise",
                      starting: str = "earliest", path: str | None = None,
                      files_per_trigger: int = 1, offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the frame topic with the broker's record schema.

    With `servers` this is Kafka, from `starting` offsets; with `path` it is
    a folder of record files with the same columns, read in file order. A
    micro-batch takes at most so many offsets or files.
    """
    if servers:
        limit = {"maxOffsetsPerTrigger": offsets_per_trigger} if offsets_per_trigger else {}
        return (spark.readStream.format("kafka").options(**limit)
                .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
                .option("startingOffsets", starting).option("groupIdPrefix", group_prefix)
                .option("includeHeaders", "false").load()
                .select(*[f.name for f in RECORD_SCHEMA.fields]))
    return file_stream(spark, path, RECORD_SCHEMA, files_per_trigger)


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_trigger: int = 1) -> DataFrame:
    """A folder of Parquet files as a stream, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .parquet(path))


def split_sendable(records: DataFrame, max_bytes: int = M.MAX_RECORD_BYTES) -> tuple[DataFrame, DataFrame]:
    """Records that a producer can send, and the others with a reason.

    A record is `null_value` without a value and `oversize` when its value is
    longer than the request limit. Values are not parsed.
    """
    reason = F.when(F.col("value").isNull(), "null_value").when(F.octet_length("value") > max_bytes, "oversize")
    marked = records.withColumn("reason", reason)
    return marked.where("reason is null").drop("reason"), marked.where("reason is not null")


def write_frame_stream(records: DataFrame, servers: str, topic: str, checkpoint: str,
                       max_bytes: int = M.MAX_RECORD_BYTES) -> StreamingQuery:
    """Publish sendable (key, value) records to Kafka; `split_sendable` gives those and the rejects."""
    return (records.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            # Room for the key and the protocol's own fields.
            .option("kafka.max.request.size", str(max_bytes + (64 << 10)))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# Progress entries that a query keeps, far more than it makes between two looks.
KEPT_PROGRESS = 10_000
LOOK_EVERY_S = 1


def start_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 partition_by: list[str] | None = None) -> StreamingQuery:
    """Start to append a stream to a Parquet table with exactly-once file commits.

    With `available_now` the query drains what is there and ends; otherwise it
    goes on until it is stopped.
    """
    # The sessionizer keeps several kinds of state, which only this state store can hold.
    for key, value in STATE_STORE_CONF.items():
        df.sparkSession.conf.set(key, value)
    df.sparkSession.conf.set("spark.sql.streaming.numRecentProgressUpdates", KEPT_PROGRESS)
    w = (df.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")).start()


def follow(running: list[tuple[StreamingQuery, Callable[[list], None] | None]],
           seconds: float | None = None) -> None:
    """Wait until all queries have ended, or stop them after so many seconds.

    Meanwhile each query's report gets the progress of finished micro-batches,
    each once. When one query fails, the others are stopped and its error is raised.
    """
    end = None if seconds is None else time.monotonic() + seconds
    last: dict = {}  # per query, batch and time of the latest progress that was reported

    def look() -> None:
        for q, report in running:
            new = [p for p in q.recentProgress if (p["batchId"], p["timestamp"]) > last.get(q.runId, (-1, ""))]
            if new:
                last[q.runId] = new[-1]["batchId"], new[-1]["timestamp"]
                if report:
                    report(new)

    active = [q for q, _ in running]
    try:
        while active and (end is None or time.monotonic() < end):
            active = [q for q in active if not q.awaitTermination(LOOK_EVERY_S)]
            look()
    finally:
        for q, _ in running:
            q.stop()
    look()
    for q, _ in running:
        if q.exception() is not None:
            raise q.exception()


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def stream_sample_latest(frames: DataFrame, delay: str = "0 seconds",
                         keep_window_time: bool = False) -> DataFrame:
    """Latest frame per camera and second, emitted once when the watermark closes the window."""
    w = frames.withWatermark("event_time", delay)
    s = sample_latest(w, camera_frame_order(w), keep_window_time=keep_window_time)
    cols = ["camera_id", "window_start", "frame_id", "event_time", "frame_rate", "movement"]
    return s.select(*cols, *(["sample_time"] if keep_window_time else []))


def stream_sessions(frames: DataFrame, policy: str, delay: str = "0 seconds",
                    gap: int | None = None, cap: int = 120) -> DataFrame:
    """Capped or until-still sessions of an edge-device frame stream, appended once each."""
    gap = gap if gap is not None else (60 if policy == "capped" else 30)
    sampled = stream_sample_latest(frames, delay, keep_window_time=True)
    return sessionize_stream(sampled, policy, gap, cap if policy == "capped" else None)


def flag_sessions_stream(records: DataFrame, delay: str = "0 seconds",
                         gap: int = 60, cap: int = 120) -> DataFrame:
    """Capped sessions from the producers' flags over the frame topic."""
    d = M.decode_frame_records(records, with_payload=False).select(
        "camera_id", "event_time", "frame_id", "partition", "offset", "movement")
    w = d.withWatermark("event_time", delay)
    s = sample_latest(w, record_order(w), keep_window_time=True)
    return sessionize_stream(s, "capped", gap, cap, id_policy="capped")


def pixel_sessions_stream(records: DataFrame, backgrounds: DataFrame, delay: str = "0 seconds",
                          gap: int = 30, threshold: int = 25, ksize: int = 21) -> DataFrame:
    """Until-still sessions from pixels over the frame topic, against static backgrounds.

    Detection runs on sampled frames only; frames with an error are skipped.
    """
    d = M.decode_frame_records(records).select(
        "camera_id", "event_time", "frame_id", "partition", "offset", "payload")
    w = d.withWatermark("event_time", delay)
    s = sample_latest(w, record_order(w), keep_window_time=True).drop("window_start")
    det = FR.detect_motion(FR.decode_frames(s), backgrounds,
                           threshold, ksize)
    usable = det.where(F.col("error").isNull())
    return sessionize_stream(usable, "until_still", gap, None, id_policy="until_still")


def stream_motion_detection(records: DataFrame, backgrounds: DataFrame, threshold: int = 25,
                            ksize: int = 21, min_area: float = 500.0) -> DataFrame:
    """Stateless detection of every decoded record, with regions, no sampling or watermark."""
    det = FR.detect_motion(FR.decode_frames(M.decode_frame_records(records)),
                           backgrounds, threshold, ksize, min_area,
                           with_regions=True)
    return det.select("partition", "offset", "camera_id", "frame_id", "event_time",
                      "changed_pixels", "movement", "error", "regions", "height", "width")


def stream_ingest_lag(records: DataFrame, window: str = "1 minute",
                      delay: str = "1 minute") -> DataFrame:
    """Delivery delay per camera and broker-time minute, each window emitted when it closes."""
    d = M.decode_frame_records_with_time(records)
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1e6)
    w = d.withWatermark("timestamp", delay).withColumn("lag", lag)
    return (w.groupBy("camera_id", F.window("timestamp", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("records"), F.max("lag").alias("max_lag"),
                 F.avg("lag").alias("mean_lag"), F.count_if(F.col("lag") > 60).alias("late"))
            .select("camera_id", F.col("w.start").alias("window_start"), "records", "max_lag",
                    "mean_lag", "late"))
