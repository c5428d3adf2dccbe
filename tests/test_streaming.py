"""Streaming jobs on small feeds written by the test, one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from framewise.operators import sessions as S
from framewise.operators.sampling import sample_camera_frames
from framewise.streaming import jobs as J
from framewise.streaming import runs as R

T0 = 1_704_067_200
FAR = 4_102_444_800  # 2100-01-01, a flush frame far past every test time


def ts(sec):
    return dt.datetime.fromtimestamp(T0 + sec, dt.timezone.utc)


def write_feed(spark, feed, batches, start=0):
    """Each batch (rows of camera, frame_id, seconds, rate, flag) becomes one file, in order."""
    os.makedirs(feed, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        data = [(c, f, ts(s) if s is not None else None, r, m) for c, f, s, r, m in rows]
        path = os.path.join(feed, f"b{i:04d}")
        spark.createDataFrame(data, J.CAMERA_FRAME_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))


def flush():
    return [("spare", 0, FAR - T0, 1.0, False)]


def sessions_of(df):
    return sorted((r.camera_id, round(r.start_time.timestamp() - T0, 6),
                   round(r.end_time.timestamp() - T0, 6), r.events_processed, r.reason)
                  for r in df.where("camera_id != 'spare'").collect())


def test_sampling_keeps_latest_per_second(spark):
    root = tempfile.mkdtemp(prefix="framewise-stream-")
    frames = [("c", i, i / 25.0, 25.0, True) for i in range(325)]
    tie = [("c", 999, 20.0, 25.0, False), ("c", 1000, 20.0, 25.0, False)]
    write_feed(spark, f"{root}/feed", [frames[:150], frames[150:], tie, flush()])
    out = R.run_stream_sample_latest(spark, f"{root}/feed", f"{root}/out", "20 seconds")
    got = sorted(r.frame_id for r in out.where("camera_id = 'c'").collect())
    exp = sorted([24 + 25 * k for k in range(13)] + [1000])
    assert got == exp


def test_sample_then_flag(spark):
    root = tempfile.mkdtemp(prefix="framewise-stream-")
    write_feed(spark, f"{root}/feed", [[("c", 0, 0.2, 25.0, True), ("c", 1, 0.8, 25.0, False)],
                                       flush()])
    for policy in ("capped", "until_still"):
        out = R.run_stream_sessions(spark, f"{root}/feed", f"{root}/out-{policy}", policy)
        assert sessions_of(out) == []


def test_quiet_scene_closes_without_flush(spark):
    root = tempfile.mkdtemp(prefix="framewise-stream-")
    still = [("c", i, float(i), 1.0, False) for i in range(1, 71)]
    write_feed(spark, f"{root}/feed", [[("c", 0, 0.0, 1.0, True)], still[:30], still[30:]])
    out = R.run_stream_sessions(spark, f"{root}/feed", f"{root}/out", "capped")
    assert sessions_of(out) == [("c", 0.0, 0.0, 1, "inactivity")]


def test_late_frame_is_dropped_and_counted(spark):
    root = tempfile.mkdtemp(prefix="framewise-stream-")
    write_feed(spark, f"{root}/feed", [
        [("c", 0, 0.5, 1.0, True), ("c", 1, 1.5, 1.0, True)],
        [("c", 2, 10.5, 1.0, True)],
        [("c", 3, 20.5, 1.0, True)],
        [("c", 9, 1.7, 1.0, False)],   # its window closed two batches earlier
        flush()])
    out = R.run_stream_sample_latest(spark, f"{root}/feed", f"{root}/out")
    got = sorted(r.frame_id for r in out.where("camera_id = 'c'").collect())
    assert got == [0, 1, 2, 3]
    m = spark.read.parquet(f"{root}/out/metrics/samples")
    assert m.agg(F.sum("dropped_by_watermark")).first()[0] == 1


@pytest.mark.parametrize("policy", ["capped", "until_still"])
def test_stream_equals_batch_with_disorder_and_restart(spark, policy):
    root = tempfile.mkdtemp(prefix="framewise-stream-")
    secs = [s + 0.25 for s in range(0, 400) if s % 7 not in (3,) and not 150 < s < 230]
    rows = [("c", i, s, 4.0, (i % 11) != 0) for i, s in enumerate(secs)]
    rows += [("d", i, s * 1.5, 4.0, True) for i, s in enumerate(range(0, 200))]
    chunks = [rows[i::5] for i in range(5)]          # disorder inside each file
    chunks = [sorted(c, key=lambda r: r[2]) for c in chunks]
    # Files in time order so that nothing is behind the 10 minute delay.
    ordered = sorted(rows, key=lambda r: r[2])
    n = len(ordered)
    batches = [ordered[k * n // 4:(k + 1) * n // 4] for k in range(4)]
    for b in batches:
        b.reverse()
    feed, out = f"{root}/feed", f"{root}/out"
    write_feed(spark, feed, batches[:2])
    R.run_stream_sessions(spark, feed, out, policy, "10 minutes")
    write_feed(spark, feed, batches[2:] + [flush()], start=2)
    got = R.run_stream_sessions(spark, feed, out, policy, "10 minutes")
    frames = spark.createDataFrame([(c, f, ts(s), r, m) for c, f, s, r, m in rows],
                                   J.CAMERA_FRAME_SCHEMA)
    fn = S.sessionize_capped if policy == "capped" else S.sessionize_until_still
    exp = fn(sample_camera_frames(frames))
    assert sessions_of(got) == sessions_of(exp)
    ids = [r.session_id for r in got.collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r.session_id for r in exp.collect())
    assert chunks
