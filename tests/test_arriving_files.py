"""Clip and picture files taken in from folders; the clips and pictures are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from framewise.operators import messages as M
from framewise.plans.clips import clip_messages
from framewise.streaming import clip_files as I
from framewise.streaming.clip_files import CLIP
from test_stream_runs import at, put

FRAME = bytes(range(4 * 4 * 3))


def clip(path: str, order: int, content: bytes = FRAME * 2, camera: str = "a", rate: float | None = 2.0, start: int = 0) -> tuple:
    return path, at(order), len(content), content, camera, at(start), rate, 4, 4, 3


def ledger(rows) -> dict:
    return {r.path: (r.status, r.frames, r.copy_of) for r in rows.collect()}


def test_clips_are_published_once_across_restarts(spark, scratch):
    from framewise.streaming import jobs as J

    feed, out = f"{scratch}/feed", f"{scratch}/out"
    put(spark, feed, 0, [clip("p1", 2), clip("p0", 3), clip("bad", 1, rate=float("inf")), clip("other", 1, camera="b")], CLIP)
    take = lambda: I.run_clip_intake(J.file_stream(spark, feed, CLIP), out, max_bytes=10_000)
    expected = {"p1": ("published", 2, None), "p0": ("copy", 0, "p1"), "bad": ("bad_frame_rate", 0, None),
                "other": ("published", 2, None)}
    assert ledger(take()) == expected
    put(spark, feed, 1, [clip("late copy", 9), clip("empty", 9, b"\0" * 47, rate=None), clip("new", 9, FRAME * 3 + b"rest", start=-5)], CLIP)
    expected |= {"late copy": ("copy", 0, "p1"), "empty": ("empty", 0, None), "new": ("published", 3, None)}
    assert ledger(take()) == expected
    assert ledger(take()) == expected
    records = I.ClipIntake(spark, out).records.read()
    assert sorted((r.path, r.frame_id) for r in records.collect()) == sorted(
        (p, i) for p, (_, n, _) in expected.items() for i in range(n))
    saved = {r.camera_id: r.path for r in I.ClipIntake(spark, out).backgrounds.latest().collect()}
    assert saved == {"a": "new", "b": "other"}


def test_a_batch_killed_before_its_ledger_is_finished_once(spark, scratch):
    clips = spark.createDataFrame([clip("p", 1), clip("q", 2)], CLIP)
    # The killed run had written its records, but not the ledger.
    I.ClipIntake(spark, scratch).records.write(clip_messages(clips.where("path = 'p'")), 0)
    for _ in range(2):
        I.ClipIntake(spark, scratch)(clips, 0)
    intake = I.ClipIntake(spark, scratch)
    assert ledger(intake.ledger.read()) == {"p": ("published", 2, None), "q": ("copy", 0, "p")}
    assert intake.records.read().count() == 2 and intake.oversize.read().isEmpty()


def test_oversize_records_are_kept_apart(spark, scratch):
    intake = I.ClipIntake(spark, scratch, max_bytes=10)
    intake(spark.createDataFrame([clip("p", 1)], CLIP), 0)
    assert ledger(intake.ledger.read()) == {"p": ("published", 2, None)}
    assert intake.records.read().isEmpty() and intake.oversize.read().count() == 2


def test_raw_files_are_clips(spark, scratch):
    """A file's folders tell its camera, start, rate and size."""
    start = dt.datetime(2026, 3, 2, 1, 2, 3)
    place = "/".join(f"{k}={v}".replace("/", "%2F").replace(":", "%3A") for k, v in {
        "camera_id": "café/1", "clip_start": start, "frame_rate": 2.5, "height": 4, "width": 4, "nChannels": 3}.items())
    os.makedirs(f"{scratch}/clips/{place}")
    with open(f"{scratch}/clips/{place}/one.raw", "wb") as f:
        f.write(FRAME * 2)
    got = I.run_clip_intake(I.raw_clip_stream(spark, f"{scratch}/clips"), f"{scratch}/out")
    assert [(r.camera_id, r.status, r.frames) for r in got.collect()] == [("café/1", "published", 2)]
    message = M.parse_records(I.ClipIntake(spark, f"{scratch}/out").records.read().where("frame_id = 1")
                              .select("key", "value"), with_payload=False).first()
    assert (message.camera_id, message.event_time.replace(tzinfo=None)) == ("café/1", start + dt.timedelta(seconds=0.4))
