"""Clip jobs against direct slicing and NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from framewise.functions import pixels as P
from framewise.sources.tables import clips


def test_halve_rounds():
    img = np.array([[[1], [2]], [[3], [5]]], np.uint8)
    assert P.halve(img).tolist() == [[[3]]]


def test_oversize_records_are_kept_apart(spark, sf01, scratch):
    from framewise.plans.clips import publish

    sizes = {(r.path, r.frame_id): len(r.value) for r in publish(clips(spark, sf01), f"{scratch}/all")[0].collect()}
    limit = sorted(sizes.values())[len(sizes) // 2] - 1
    sent, _ = publish(clips(spark, sf01), f"{scratch}/some", limit)
    rejected = spark.read.parquet(f"{scratch}/some/records").where("status = 'oversize'")
    assert {(r.path, r.frame_id) for r in sent.collect()} == {k for k, n in sizes.items() if n <= limit}
    assert {(r.path, r.frame_id) for r in rejected.collect()} == {k for k, n in sizes.items() if n > limit}


def test_clips_are_monitored_with_their_own_backgrounds(spark, data_root):
    """Publishing, detection and sessions in one job, against the rules followed frame by frame."""
    import os

    import models
    from framewise.plans.clips import monitor_clips

    folder = os.path.join(data_root, "sf0.1")
    first, frames = {}, {}
    for r in clips(spark, folder).withColumn("us", F.unix_micros("clip_start")).collect():
        size = r.height * r.width * r.nChannels
        whole = r.length // size if size else 0
        pixels = np.frombuffer(bytes(r.content[:whole * size]), np.uint8).reshape(whole, r.height, r.width, r.nChannels)
        halves = [P.halve(p) for p in pixels]
        if whole and (r.us, r.path) < first.get(r.camera_id, ((r.us + 1, ""), None))[0]:
            first[r.camera_id] = ((r.us, r.path), P.blur(P.to_gray(halves[0]), 21))
        for k, half in enumerate(halves if (r.frame_rate or 0) > 0 else []):
            us = r.us + int(k / r.frame_rate * 1_000_000)
            us = int(float(f"{us // 1_000_000}.{us % 1_000_000:06d}") * 1_000_000.0)
            best = frames.setdefault((r.camera_id, us // 1_000_000), (us, k, half.shape, half.tobytes(), half))
            if (us, k, half.shape, half.tobytes()) > best[:4]:
                frames[r.camera_id, us // 1_000_000] = (us, k, half.shape, half.tobytes(), half)
    seen = []
    for (camera, _), (us, k, _, _, half) in frames.items():
        background = first[camera][1]
        if background.shape == half.shape[:2]:
            seen.append((camera, k, us, None, bool(P.changed_mask(P.blur(P.to_gray(half), 21), background, 25).any())))
    got = {(r.camera_id, r.session_id, r.reason, r.s, r.e, r.duration, r.events_processed)
           for r in monitor_clips(spark, folder).withColumn("s", F.unix_micros("start_time"))
           .withColumn("e", F.unix_micros("end_time")).collect()}
    assert got == set(models.until_still(seen)) and got
