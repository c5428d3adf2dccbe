"""Streaming runs from a plain session: restarts, running totals, rejects and bounded replays."""

from __future__ import annotations

import base64
import datetime as dt
import json
import math
import os
import threading
import time

from framewise.operators import messages as M
from framewise.streaming import jobs as J
from framewise.streaming import runs as R

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(second: float) -> dt.datetime:
    return START + dt.timedelta(seconds=second)


def put(spark, feed: str, order: int, rows: list, schema) -> None:
    path = f"{feed}/b{order:03d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (1_000_000 + order, 1_000_000 + order))


def test_counters_go_on_after_a_restart(spark, scratch):
    """Six files with five moving frames each, far apart, so that each file holds one session."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    for k in range(6):
        put(spark, feed, k, [("a", i, at(1000 * k + i), 1.0, True) for i in range(5)], J.CAMERA_FRAME_SCHEMA)
        if k == 2:
            R.run_stream_session_counters(spark, feed, out)
    put(spark, feed, 6, [("z", 0, at(10**6), 1.0, False)], J.CAMERA_FRAME_SCHEMA)
    counters = R.run_stream_session_counters(spark, feed, out)
    assert max(tuple(r)[1:] for r in counters.collect()) == (30, 30, 6)
    assert tuple(R.read_counters(spark, out).first()) == (30, 30, 6)


def test_totals_survive_a_kill(spark, scratch):
    """A batch that was written but not committed is repeated, and one that was never reported is counted all the same."""
    from framewise.streaming import totals as T

    frames = [spark.createDataFrame([("a", i, at(t), 1.0, True) for i, t in enumerate(times)], J.CAMERA_FRAME_SCHEMA)
              for times in ([0, 1, 10], [3, 8.5, 9.2, 12], [8.999, 9.0, 30])]
    for batch in (0, 1, 1, 2, 2):
        # Each repetition belongs to a new run.
        T.count_late(T.lateness(spark, scratch), "1 second")(frames[batch], batch)
        T.count_received(T.received(spark, scratch))(frames[batch], batch)
    # Watermarks: none, 9 and 11 seconds; the second of 8.5 ends at 9.
    assert tuple(T.lateness(spark, scratch).latest().first()) == (10, 4, START.timestamp() * 1e6 + 30e6)
    assert T.received(spark, scratch).latest().first().events_received == 10


def test_late_frames_of_a_run_are_counted(spark, scratch):
    """Each file is a batch. Spark itself drops the later one of both late frames."""
    from framewise.streaming import totals as T

    feed, out = f"{scratch}/feed", f"{scratch}/out"
    for k, times in enumerate(([0, 100], [50, 99, 100, 101, 300], [299, 298, 10, 400])):
        put(spark, feed, k, [("a", i, at(t), 1.0, True) for i, t in enumerate(times)], J.CAMERA_FRAME_SCHEMA)
    R.run_stream_sample_latest(spark, feed, out, "2 seconds")
    dropped = spark.read.parquet(f"{out}/metrics/samples").agg({"dropped_by_watermark": "sum"}).first()[0]
    assert (T.lateness(spark, out).latest().first().late, dropped) == (2, 1)


def record(offset: int, second: float, value: bytes | None = None) -> tuple:
    # A made-up frame of one pixel.
    message = {"timestamp": at(second).timestamp(), "frame_id": offset, "frame_rate": 1.0, "movement": True,
               "frame_bytes": base64.b64encode(bytes([0, 1, 0, 1, 0, 3, 9, 9, 9])).decode()}
    return b"cam", value or json.dumps(message).encode(), "t", 0, offset, at(second), 0


def test_replay_keeps_the_session_open_at_the_stop(spark, scratch):
    put(spark, f"{scratch}/feed", 0, [record(i, i) for i in range(4)], J.RECORD_SCHEMA)
    rows = R.run_replay_bounded(spark, f"{scratch}/feed", f"{scratch}/out", seconds=8).collect()
    assert [(r.camera_id, r.events_processed) for r in rows] == [("cam", 4)]


def test_a_running_consumer_takes_in_new_records(spark, scratch):
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    put(spark, feed, 0, [record(0, 0), record(1, 1)], J.RECORD_SCHEMA)
    before = {q.id for q in spark.streams.active}
    consumer = threading.Thread(target=R.run_flag_sessions_stream, args=(spark, feed, out),
                                kwargs={"seconds": math.inf, "gap": 5, "cap": 7})
    consumer.start()
    end = time.monotonic() + 120

    def wait_for(table: str) -> list:
        while time.monotonic() < end:
            if os.path.isdir(f"{out}/{table}/_spark_metadata"):
                schema = {"sessions": "reason string, events_processed long", "quarantine": "offset long, reason string"}
                if rows := spark.read.schema(schema[table]).parquet(f"{out}/{table}").collect():
                    return [tuple(r) for r in rows]
            time.sleep(1)
        return []

    try:
        while time.monotonic() < end and not os.path.isdir(f"{out}/sessions/_spark_metadata"):
            time.sleep(1)
        # These arrive while the consumer runs: one closes the session, the other is rejected.
        put(spark, feed, 1, [record(2, 1000), record(3, 1000, b"{")], J.RECORD_SCHEMA)
        assert wait_for("sessions") == [("inactivity", 2)]
        assert wait_for("quarantine") == [(3, "bad_json")]
        assert consumer.is_alive()
    finally:
        for q in spark.streams.active:
            if q.id not in before:
                q.stop()
        consumer.join(60)
    assert not consumer.is_alive()


def test_records_that_cannot_be_sent_are_kept(spark, scratch):
    rows = [record(0, 0, b"x" * 10), record(1, 0, b"x" * 11), (None, None, "t", 0, 2, at(0), 0)]
    put(spark, f"{scratch}/feed", 0, rows, J.RECORD_SCHEMA)
    for _ in range(2):  # a second run finds nothing new
        got = R.run_write_frame_stream(spark, f"{scratch}/feed", f"{scratch}/out", max_bytes=10)
        assert sorted((r.offset, r.value_bytes, r.reason) for r in got.collect()) == [
            (0, 10, None), (1, 11, "oversize"), (2, None, "null_value")]


def test_only_whole_json_objects_are_messages(spark):
    good = record(0, 0)[1].decode()
    cases = {good: None, good + "\r\n\t": None, " " + good: None, good[:-1] + ', "frame_id": 0}': None,
             good + " x": "bad_json", good + "}": "bad_json", good + good: "bad_json", good + "," + good: "bad_json",
             good + " x}": "bad_json", good + ']': "bad_json", good + ',1]}': "bad_json", "[1]": "bad_json"}
    rows = spark.createDataFrame([record(i, 0, c.encode()) for i, c in enumerate(cases)], J.RECORD_SCHEMA)
    got = {bytes(r.value).decode(): r.reason for r in M.parse_records(rows).collect()}
    assert got == cases
