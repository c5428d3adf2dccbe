"""A live board of the cameras, kept by a flag consumer that runs on.

The board has one row per camera. Each micro-batch of records is reduced to a
row per camera and merged into the last board, which is written as a new table.
A batch that is repeated after a crash finds its board there and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.operators import messages as M
from framewise.operators.reports import format_sessions
from framewise.streaming import jobs as J
from framewise.streaming.batches import BatchTable
from framewise.streaming.runs import metrics_report, start_late_count
from framewise.streaming.sessionizer import SESSION_SCHEMA

# Boards that stay readable after newer ones were written.
KEPT = 10
STATUS = ("camera_id string, records long, rejected long, "
          "latest struct<event_time: timestamp, frame_id: long, partition: int, offset: long, moving: boolean>")


def _status(parsed: DataFrame) -> DataFrame:
    """Parsed records as one row per camera."""
    good = F.col("reason").isNull() & F.col("event_time").isNotNull()
    frame = F.struct("event_time", "frame_id", "partition", "offset", F.coalesce("movement", F.lit(False)).alias("moving"))
    return parsed.groupBy("camera_id").agg(F.count("*").alias("records"), F.count("reason").alias("rejected"),
                                           F.max(F.when(good, frame)).alias("latest"))


def board_table(spark: SparkSession, out: str) -> BatchTable:
    return BatchTable(spark, f"{out}/board", STATUS, KEPT)


def update_board(table: BatchTable, parsed: DataFrame, batch: int) -> None:
    """Merge a micro-batch of parsed records into the last board."""
    merged = table.latest(before=batch).unionByName(_status(parsed)).groupBy("camera_id").agg(
        F.sum("records").alias("records"), F.sum("rejected").alias("rejected"), F.max("latest").alias("latest"))
    table.write(merged, batch)


def read_board(spark: SparkSession, out: str) -> DataFrame:
    """The current board of a consumer that writes to `out`.

    One row per camera: records, rejected, last_time and moving of its latest
    frame, and sessions, the number of its closed sessions so far.
    """
    status = board_table(spark, out).latest()
    closed = spark.read.schema(SESSION_SCHEMA).parquet(f"{out}/sessions").groupBy("camera_id").agg(F.count("*").alias("sessions"))
    return status.join(closed, "camera_id", "left").select(
        "camera_id", "records", "rejected", F.col("latest.event_time").alias("last_time"),
        F.col("latest.moving").alias("moving"), F.coalesce("sessions", F.lit(0)).alias("sessions"))


def run_live_board(spark: SparkSession, feed: str | None, out: str, delay: str = "0 seconds", gap: int = 60, cap: int = 120,
                   seconds: float | None = None, servers: str | None = None, topic: str = "camera-frames",
                   files_per_trigger: int = 1, offsets_per_trigger: int | None = None,
                   announce: Callable[[str], None] = print) -> DataFrame:
    """The flag consumer with a live board: sessions, rejects and a status row per camera.

    Sessions are appended to `out/sessions` as they close and each is announced
    once, by its sentence. Rejected records go to `out/quarantine` with a
    reason. `read_board` gives the board at any time, also from another program.
    Records behind the watermark are counted in `out/totals/lateness`.

    Without `seconds` the run ends once everything there is has been read;
    otherwise it takes in new records for that time (`math.inf`: until its
    queries are stopped). Running again with the same `out` goes on where the
    last run ended.
    """
    limits = {"files_per_trigger": files_per_trigger, "offsets_per_trigger": offsets_per_trigger}
    records = J.read_frame_stream(spark, topic, servers=servers, path=feed, **limits)
    available_now = seconds is None

    def tell(sessions: DataFrame, _: int) -> None:
        for row in format_sessions(sessions, gap, cap).toLocalIterator():
            announce(f"{row['camera_id']}: {row['message']}")

    def tell_new() -> None:
        """Announce the sessions that the table holds beyond those announced before."""
        closed = J.file_stream(spark, f"{out}/sessions", SESSION_SCHEMA, files_per_trigger=1000)
        closed.writeStream.foreachBatch(tell).option("checkpointLocation", f"{out}/_checkpoints/announced") \
            .trigger(availableNow=True).start().awaitTermination()

    count = metrics_report(spark, f"{out}/metrics/sessions")

    def report(progress: list) -> None:
        count(progress)
        tell_new()

    sessions = J.start_append(J.flag_sessions_stream(records, delay, gap, cap), f"{out}/sessions",
                              f"{out}/_checkpoints/sessions", available_now)
    rejected = J.start_append(M.quarantine_records(records), f"{out}/quarantine", f"{out}/_checkpoints/quarantine", available_now)
    parsed = M.parse_records(records, with_payload=False).select(
        "camera_id", "reason", "event_time", "frame_id", "partition", "offset", "movement")
    table = board_table(spark, out)
    board = parsed.writeStream.foreachBatch(lambda rows, batch: update_board(table, rows, batch)).option("checkpointLocation", f"{out}/_checkpoints/board")
    board = (board.trigger(availableNow=True) if available_now else board.trigger(processingTime="1 second")).start()
    late = start_late_count(parsed.where("reason is null"), delay, out, available_now)
    J.follow([(sessions, report), (rejected, None), (board, None), (late, None)], seconds)
    return read_board(spark, out)
