"""Footage, thinned archive, median backgrounds and fitted thresholds against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import record_model as RM
from compare import norm
from framewise.functions import pixels as P
from framewise.operators import frames as FR
from framewise.operators import footage as O
from framewise.operators import messages as M
from framewise.operators import sessions as S
from framewise.operators.thresholds import best_thresholds
from framewise.plans import consumers, footage
from framewise.sources.tables import backgrounds, frame_records


def picture(payload: bytes) -> np.ndarray | None:
    """The pixels of a whole raw frame."""
    if len(payload) < 6:
        return None
    h, w, c = (int.from_bytes(payload[i:i + 2], "big") for i in (0, 2, 4))
    return np.frombuffer(payload, np.uint8, offset=6).reshape(h, w, 3) if c == 3 and len(payload) - 6 == h * w * 3 else None


class Records:
    """The decodable records of a folder, their copies, samples and sessions."""

    def __init__(self, spark, folder: str):
        self.folder = folder
        self.frames, first = {}, {}
        for r in frame_records(spark, folder).collect():
            reason, f = RM.decode(r.value)
            if not reason:
                key = (r.partition, r.offset)
                self.frames[key] = f | {"camera": RM.camera(r.key)}
                copy = (self.frames[key]["camera"], bytes(r.value))
                first[copy] = min(first.get(copy, ((r.timestamp, *key),)), ((r.timestamp, *key),))
        self.first = {v[0][1:] for v in first.values()}
        seconds = {}
        for key, f in self.frames.items():
            second = f["camera"], f["event_us"] // 1_000_000
            seconds[second] = max(seconds.get(second, ()), (f["event_us"], f["frame_id"], *key))
        self.sampled = {v[2:] for v in seconds.values()}
        self.sessions = [(r.session_id, r.camera_id, norm(r.start_time), norm(r.end_time))
                         for r in consumers.flag_sessions_batch(spark, folder).collect()]

    def session(self, key) -> str | None:
        f = self.frames[key]
        found = [s for s, camera, start, end in self.sessions
                 if camera == f["camera"] and start <= f["event_us"] < end + 1_000_000]
        assert len(found) <= 1
        return found[0] if found else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_root):
    return Records(spark, os.path.join(data_root, request.param))


def test_footage_joins_each_frame_of_a_session_once(spark, stored):
    pieces = defaultdict(list)
    for key in stored.first:
        f = stored.frames[key]
        if picture(f["payload"]) is not None and stored.session(key):
            pieces[stored.session(key)].append((f["event_us"], f["frame_id"], *key, f["payload"]))
    expected = {s: (camera, start, end, len(pieces[s]), b"".join(p[-1] for p in sorted(pieces[s])))
                for s, camera, start, end in stored.sessions}
    got = {r[0]: tuple(map(norm, r[1:])) for r in footage.session_footage(spark, stored.folder).collect()}
    assert got == expected


def test_session_without_a_usable_frame_has_empty_footage(spark, sf01):
    row = ("s", "nobody", dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2))
    sessions = spark.createDataFrame([row], "session_id string, camera_id string, start_time timestamp, end_time timestamp")
    got = O.session_footage(frame_records(spark, sf01), sessions).first()
    assert (got.frames, bytes(got.content)) == (0, b"")


def test_archive_keeps_sessions_and_a_frame_a_minute(spark, stored):
    quiet = {}
    for key in stored.sampled:
        f = stored.frames[key]
        if not stored.session(key):
            minute = f["camera"], f["event_us"] // 60_000_000
            quiet[minute] = min(quiet.get(minute, (float("inf"),)), (f["event_us"], f["frame_id"], *key))
    expected = {key: stored.session(key) for key in stored.frames if stored.session(key)} | {v[2:]: None for v in quiet.values()}
    kept = footage.thin_frame_archive(spark, stored.folder)
    assert {(r.partition, r.offset): r.session_id for r in kept.collect()} == expected
    assert all(bytes(r.payload) == stored.frames[r.partition, r.offset]["payload"] for r in kept.collect())
    # The thinned archive has the same sessions.
    again = S.sessionize_capped(consumers.sample_records(kept, ["movement"]), policy="capped")
    assert sorted(r.session_id for r in again.collect()) == sorted(s[0] for s in stored.sessions)


def test_backgrounds_are_medians_of_the_usual_size(spark, stored):
    images = defaultdict(list)
    for key in stored.sampled:
        image = picture(stored.frames[key]["payload"])
        if image is not None:
            images[stored.frames[key]["camera"]].append(image)
    expected = {}
    for camera, found in images.items():
        sizes = Counter(i.shape[:2] for i in found)
        size = max(sizes, key=lambda s: (sizes[s], s))
        stack = np.sort([P.blur(P.to_gray(i)) for i in found if i.shape[:2] == size], axis=0)
        expected[camera] = (len(stack), *size, 1, stack[(len(stack) + 1) // 2 - 1].tobytes())
    got = {r[0]: tuple(map(norm, r[1:])) for r in footage.refresh_backgrounds(spark, stored.folder).collect()}
    assert got == expected


def test_thresholds_equal_trying_every_one(spark):
    rng = np.random.default_rng(4)
    rows = [(camera, bool(flag), int(np.clip(rng.normal(60 if flag else 30, spread), 0, 255)))
            for camera, spread in (("a", 5), ("b", 30), ("c", 90)) for flag in rng.integers(0, 2, 80)]
    rows += [("all still", False, 255), ("all moving", True, 0), ("default", True, 26), ("default", False, 25)]
    expected = set()
    for camera in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == camera]
        agree = [sum(flag == (largest > t) for _, flag, largest in own) for t in range(256)]
        best = min(range(256), key=lambda t: (-agree[t], abs(t - 25), t))
        expected.add((camera, len(own), best, agree[best], agree[25]))
    got = best_thresholds(spark.createDataFrame(rows, "camera_id string, movement boolean, largest int"))
    assert set(map(tuple, got.collect())) == expected


def test_default_threshold_agrees_as_detection_does(spark, sf01):
    pairs = {r.camera_id: (r.both_moving + r.both_still, r.both_moving + r.both_still + r.flag_only + r.pixels_only)
             for r in consumers.flag_vs_pixel_agreement(spark, sf01).collect()}
    got = footage.calibrate_thresholds(spark, sf01).collect()
    assert {r.camera_id: (r.agreeing_default, r.frames) for r in got} == pairs
    assert all(r.agreeing >= r.agreeing_default for r in got)


def test_large_backgrounds_are_joined_in_parts(spark, sf01):
    """With nothing broadcast, results are the same and a busy camera's frames lie in many groups."""
    images = FR.decode_frames(M.decode_frame_records(frame_records(spark, sf01))).drop("data")
    small = FR.attach_background(images, backgrounds(spark, sf01))
    columns = ["partition", "offset", "camera_id", "bg_height", "bg_width", "fits"]
    expected = sorted(map(tuple, small.select(columns).collect()), key=repr)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spread = FR.attach_background(images, backgrounds(spark, sf01), broadcast_bytes=0).select(columns)
        assert sorted(map(tuple, spread.collect()), key=repr) == expected
        plan = spread._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and all("camera_id" in k and "_part" in k for k in keys)


def test_only_sampled_payloads_are_decoded(spark, sf01):
    """Payloads are decoded above the join with the sample, not in the scan of all records."""
    records = frame_records(spark, sf01)
    good, _ = M.split_records(records)
    plan = consumers.sampled_images(records, good)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("unbase64") < plan.index("Join Inner")
    assert "unbase64" not in plan[plan.index("Join Inner"):]


def test_head_and_length_tell_the_picture_size(spark, stored):
    rows = M.index_records(frame_records(spark, stored.folder)).where("reason is null") \
        .select("partition", "offset", "payload_bytes", FR.image_size(F.col("head"), F.col("payload_bytes")).alias("size"))
    for r in rows.collect():
        payload = stored.frames[r.partition, r.offset]["payload"]
        image = picture(payload)
        assert (r.payload_bytes, r.size and tuple(r.size)) == (len(payload), None if image is None else image.shape[:2])
