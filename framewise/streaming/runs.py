"""Runnable streaming jobs: source folder or topic in, tables and metrics out.

Each run appends its output to Parquet tables under `out` with checkpoints
under `out/_checkpoints`, records the per-batch progress that Spark reports in
`out/metrics`, and returns the output tables. Frames that come behind the
watermark are counted in `out/totals/lateness`, which a crash doesn't harm. Running again with the same `out` resumes from the checkpoints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framewise.operators import messages as M
from framewise.streaming import jobs as J
from framewise.streaming import totals as T
from framewise.streaming.sessionizer import SESSION_SCHEMA


def metrics_report(spark: SparkSession, path: str) -> Callable[[list], None]:
    """Appends one row per finished micro-batch to the table at `path`."""
    def report(progress: list) -> None:
        rows = [(int(p["batchId"]), int(p.get("numInputRows", 0) or 0),
                 sum(int(o.get("numRowsDroppedByWatermark", 0) or 0) for o in p.get("stateOperators", [])),
                 (p.get("eventTime") or {}).get("watermark")) for p in progress]
        (spark.createDataFrame(rows, "batch_id long, input_rows long, dropped_by_watermark long, watermark string")
         .coalesce(1).write.mode("append").parquet(path))

    return report


COUNTERS = ["events_received", "events_processed", "sessions_processed"]


def read_counters(spark: SparkSession, out: str) -> DataFrame:
    """The consumer's counters so far, in one row: moving frames, frames in closed sessions, closed sessions."""
    received = T.received(spark, out).latest().agg(F.coalesce(F.max("events_received"), F.lit(0)).alias("events_received"))
    closed = spark.read.schema(SESSION_SCHEMA).parquet(f"{out}/sessions").agg(
        F.coalesce(F.sum("events_processed"), F.lit(0)).alias("events_processed"), F.count("*").alias("sessions_processed"))
    return received.join(closed)  # a row each


def start_totals(rows: DataFrame, add: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start to add up a stream's rows, batch by batch."""
    w = rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")).start()


def start_late_count(frames: DataFrame, delay: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Start to count the frames that come behind the watermark; `totals.lateness` gives the result."""
    return start_totals(frames.select("event_time"), T.count_late(T.lateness(frames.sparkSession, out), delay),
                        f"{out}/_checkpoints/lateness", available_now)


def _run_all(spark: SparkSession, tables: dict[str, DataFrame], out: str, seconds: float | None = None,
             partition_by: list[str] | None = None, timed: DataFrame | None = None, delay: str = "0 seconds") -> list[DataFrame]:
    """Append several streams to their tables at the same time.

    Without `seconds` they end once everything there is has been read;
    otherwise they take in what arrives during that time. Rows of `timed` that
    come behind the watermark are counted.
    """
    running = [(J.start_append(df, f"{out}/{name}", f"{out}/_checkpoints/{name}", seconds is None, partition_by),
                metrics_report(spark, f"{out}/metrics/{name}")) for name, df in tables.items()]
    if timed is not None:
        running.append((start_late_count(timed, delay, out, seconds is None), None))
    J.follow(running, seconds)
    return [spark.read.schema(df.schema).parquet(f"{out}/{name}") for name, df in tables.items()]


def _run(spark: SparkSession, df: DataFrame, out: str, name: str, **kw) -> DataFrame:
    return _run_all(spark, {name: df}, out, **kw)[0]


def run_stream_sample_latest(spark: SparkSession, feed: str, out: str,
                             delay: str = "0 seconds", files_per_trigger: int = 1) -> DataFrame:
    """Sample an edge-device frame feed per camera and second."""
    frames = J.file_stream(spark, feed, J.CAMERA_FRAME_SCHEMA, files_per_trigger)
    return _run(spark, J.stream_sample_latest(frames, delay), out, "samples", timed=frames, delay=delay)


def run_stream_sessions(spark: SparkSession, feed: str, out: str, policy: str,
                        delay: str = "0 seconds", files_per_trigger: int = 1) -> DataFrame:
    """Sessions of an edge-device frame feed under one policy."""
    frames = J.file_stream(spark, feed, J.CAMERA_FRAME_SCHEMA, files_per_trigger)
    return _run(spark, J.stream_sessions(frames, policy, delay), out, "sessions", timed=frames, delay=delay)


def run_stream_session_counters(spark: SparkSession, feed: str, out: str,
                                delay: str = "0 seconds", files_per_trigger: int = 1) -> DataFrame:
    """Capped sessions of a frame feed with the consumer's counters as running totals.

    While the stream runs, the totals are appended to `out/counters`; the last
    row holds those at the end. They are counted from the written rows, so a
    restart goes on from them, also after a crash.
    """
    frames = J.file_stream(spark, feed, J.CAMERA_FRAME_SCHEMA, files_per_trigger)

    def report(progress: list) -> None:
        metrics(progress)
        read_counters(spark, out).select(F.lit(int(progress[-1]["batchId"])).cast("long").alias("batch_id"), *COUNTERS) \
            .coalesce(1).write.mode("append").parquet(f"{out}/counters")

    metrics = metrics_report(spark, f"{out}/metrics/sessions")
    received = start_totals(J.stream_sample_latest(frames, delay), T.count_received(T.received(spark, out)),
                            f"{out}/_checkpoints/received")
    sessions = J.start_append(J.stream_sessions(frames, "capped", delay), f"{out}/sessions", f"{out}/_checkpoints/sessions")
    J.follow([(received, None), (start_late_count(frames, delay, out), None), (sessions, report)])
    read_counters(spark, out).select(F.lit(None).cast("long").alias("batch_id"), *COUNTERS) \
        .coalesce(1).write.mode("append").parquet(f"{out}/counters")
    return spark.read.parquet(f"{out}/counters")


def run_flag_sessions_stream(spark: SparkSession, feed: str | None, out: str,
                             delay: str = "0 seconds", servers: str | None = None,
                             topic: str = "camera-frames", gap: int = 60, cap: int = 120,
                             seconds: float | None = None, files_per_trigger: int = 1,
                             offsets_per_trigger: int | None = None) -> DataFrame:
    """The flag consumer as a stream: quarantine and capped sessions tables, fed together.

    It ends once everything there is has been read. With `seconds` it keeps
    running and takes in new records for that time; `math.inf` runs it until
    its queries are stopped.
    """
    records = J.read_frame_stream(spark, topic, servers=servers, path=feed, files_per_trigger=files_per_trigger,
                                  offsets_per_trigger=offsets_per_trigger)
    return _run_all(spark, {"sessions": J.flag_sessions_stream(records, delay, gap, cap),
                            "quarantine": M.quarantine_records(records)}, out, seconds,
                    timed=M.decode_frame_records(records, with_payload=False), delay=delay)[0]


def run_pixel_sessions_stream(spark: SparkSession, feed: str | None, backgrounds: DataFrame,
                              out: str, delay: str = "0 seconds", servers: str | None = None,
                              topic: str = "camera-frames", gap: int = 30,
                              seconds: float | None = None, files_per_trigger: int = 1,
                              offsets_per_trigger: int | None = None) -> DataFrame:
    """The pixel consumer as a stream: quarantine and until-still sessions tables, fed together.

    The backgrounds are read once, before the stream starts. It runs as long
    as `run_flag_sessions_stream` does.
    """
    bgs = backgrounds.cache()
    bgs.count()
    records = J.read_frame_stream(spark, topic, servers=servers, path=feed, files_per_trigger=files_per_trigger,
                                  offsets_per_trigger=offsets_per_trigger)
    return _run_all(spark, {"sessions": J.pixel_sessions_stream(records, bgs, delay, gap),
                            "quarantine": M.quarantine_records(records)}, out, seconds,
                    timed=M.decode_frame_records(records, with_payload=False), delay=delay)[0]


def run_land_decoded_frames(spark: SparkSession, feed: str | None, out: str,
                            servers: str | None = None, topic: str = "camera-frames",
                            files_per_trigger: int = 1) -> DataFrame:
    """Decode the topic into a frames table (by UTC date) and a quarantine table."""
    from framewise.operators.reports import utc_day

    records = J.read_frame_stream(spark, topic, servers=servers, path=feed, files_per_trigger=files_per_trigger)
    _run(spark, M.quarantine_records(records), out, "quarantine")
    records = J.read_frame_stream(spark, topic, servers=servers, path=feed, files_per_trigger=files_per_trigger)
    frames = M.decode_frame_records(records).withColumn("event_date", utc_day(F.col("event_time")))
    _run(spark, frames, out, "frames", partition_by=["event_date"])
    return spark.read.parquet(f"{out}/frames").select(*M.DECODED_COLUMNS)


def run_read_frame_stream(spark: SparkSession, feed: str | None, out: str,
                          servers: str | None = None, topic: str = "camera-frames",
                          files_per_trigger: int = 1) -> DataFrame:
    """Copy every record of the topic, unparsed, into a table."""
    records = J.read_frame_stream(spark, topic, servers=servers, path=feed, files_per_trigger=files_per_trigger)
    return _run(spark, records, out, "records")


def run_stream_motion_detection(spark: SparkSession, feed: str | None, backgrounds: DataFrame,
                                out: str, servers: str | None = None,
                                topic: str = "camera-frames",
                                files_per_trigger: int = 1) -> DataFrame:
    """Detections of every record appended to `detections`, and their regions to `regions`.

    The regions table is fed by a second stream over the detections table, so
    each detection's pixels are read once.
    """
    bgs = backgrounds.cache()
    bgs.count()
    records = J.read_frame_stream(spark, topic, servers=servers, path=feed, files_per_trigger=files_per_trigger)
    det = _run(spark, J.stream_motion_detection(records, bgs), out, "detections")
    det_stream = J.file_stream(spark, f"{out}/detections", det.schema, files_per_trigger=1000)
    regions = (det_stream.where(F.col("error").isNull())
               .select("partition", "offset", "camera_id", "event_time", F.inline("regions")))
    _run(spark, regions, out, "regions")
    return det.select("partition", "offset", "camera_id", "frame_id", "event_time",
                      "changed_pixels", "movement", "error")


def run_stream_ingest_lag(spark: SparkSession, feed: str | None, out: str,
                          servers: str | None = None, topic: str = "camera-frames",
                          files_per_trigger: int = 1) -> DataFrame:
    """Per camera and broker-time minute delivery delay, appended as windows close."""
    records = J.read_frame_stream(spark, topic, servers=servers, path=feed, files_per_trigger=files_per_trigger)
    return _run(spark, J.stream_ingest_lag(records), out, "ingest_lag")


def run_replay_bounded(spark: SparkSession, feed: str | None, out: str, seconds: float = 30.0,
                       servers: str | None = None, topic: str = "camera-frames",
                       files_per_trigger: int = 1) -> DataFrame:
    """Capped sessions of whatever arrives within `seconds` of wall-clock time.

    Records are landed while time runs and then analysed as a batch, so
    sessions still open at the stop are part of the result.
    """
    from framewise.plans.consumers import flag_sessions

    records = J.read_frame_stream(spark, topic, servers=servers, path=feed, files_per_trigger=files_per_trigger)
    landed = _run(spark, records, out, "records", seconds=seconds)
    sessions, rejected = flag_sessions(landed)
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    sessions.write.mode("overwrite").parquet(f"{out}/sessions")
    return spark.read.parquet(f"{out}/sessions")


def run_write_frame_stream(spark: SparkSession, feed: str, out: str, servers: str | None = None,
                           topic: str = "camera-frames", max_bytes: int = M.MAX_RECORD_BYTES) -> DataFrame:
    """Send a stream of records to a topic, or to the folder `out/sent` standing in for it.

    Records that can't be sent go to `out/rejected` with their reason. Returns
    one row per record: partition, offset, value_bytes and the reason, null for
    a sent record. Running again resumes both parts from their checkpoints.
    """
    sendable, rejects = J.split_sendable(J.file_stream(spark, feed, J.RECORD_SCHEMA), max_bytes)
    if servers:
        J.write_frame_stream(sendable, servers, topic, f"{out}/_checkpoints/topic", max_bytes).awaitTermination()
        sendable = sendable.withColumn("value_bytes", F.octet_length("value").cast("long")).drop("value")
    sent, rejected = _run_all(spark, {"sent": sendable, "rejected": rejects}, out)
    size = F.col("value_bytes") if servers else F.octet_length("value").cast("long")
    return sent.select("partition", "offset", size.alias("value_bytes"), F.lit(None).cast("string").alias("reason")) \
        .unionByName(rejected.select("partition", "offset", F.octet_length("value").cast("long").alias("value_bytes"),
                                     "reason"))
