"""Pixel jobs through Spark against the same rules applied frame by frame in NumPy."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import record_model as RM
from framewise.functions import pixels as P
from framewise.operators import frames as FR
from framewise.operators import messages as M
from framewise.sources.tables import backgrounds, frame_records


def _bg_map(spark, folder):
    out = {}
    for r in backgrounds(spark, folder).collect():
        b = r.background
        out[r.camera_id] = (b.height, b.width, b.nChannels, None if b.data is None else bytes(b.data))
    return out


def _expected(spark, folder, threshold=25, ksize=21, min_area=500.0):
    bgs = _bg_map(spark, folder)
    det, regs = {}, {}
    for r in frame_records(spark, folder).collect():
        reason, f = RM.decode(r.value)
        if reason:
            continue
        k = (r.partition, r.offset)
        cam = RM.camera(r.key)
        p = f["payload"]
        h, w, c = (int.from_bytes(p[0:2], "big"), int.from_bytes(p[2:4], "big"),
                   int.from_bytes(p[4:6], "big")) if len(p) >= 6 else (0, 0, 0)
        if len(p) < 6 or c != 3 or len(p) - 6 != h * w * c:
            det[k] = (None, "bad_frame")
            continue
        if cam not in bgs:
            det[k] = (None, "no_background")
            continue
        bh, bw, bc, bd = bgs[cam]
        if bh != h or bw != w or bc != 1 or bd is None or len(bd) != h * w:
            det[k] = (None, "background_size")
            continue
        img = np.frombuffer(p[6:], np.uint8).reshape(h, w, 3)
        g = P.blur(P.to_gray(img), ksize)
        m = P.changed_mask(g, np.frombuffer(bd, np.uint8).reshape(h, w), threshold)
        det[k] = (int(m.sum()), None)
        for x, y, bw_, bh_, a in P.regions(m, min_area):
            regs[(r.partition, r.offset, x, y, bw_, bh_)] = a
    return det, regs


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_detect_motion_and_regions_match_numpy(spark, data_root, name):
    folder = os.path.join(data_root, name)
    exp_det, exp_regs = _expected(spark, folder)
    images = FR.decode_frames(M.decode_frame_records(frame_records(spark, folder)))
    d = FR.detect_motion(images, backgrounds(spark, folder), with_regions=True)
    got = {(r.partition, r.offset): (r.changed_pixels, r.error) for r in d.collect()}
    assert got == exp_det
    regs = {(r.partition, r.offset, r.x, r.y, r.w, r.h): r.area
            for r in FR.motion_regions(d).collect()}
    assert regs == exp_regs


def _frame_rows(frames):
    """Raw-payload records (made up for the test) for one camera, one frame each."""
    rows = []
    for i, img in enumerate(frames):
        h, w, c = img.shape
        payload = h.to_bytes(2, "big") + w.to_bytes(2, "big") + c.to_bytes(2, "big") + img.tobytes()
        rows.append((i, "cam", payload))
    return rows


def test_hand_pixel_cases(spark):
    bg_img = np.full((48, 64), 100, np.uint8)

    def frame(level=100, block=None, px=None):
        f = np.full((48, 64, 3), level, np.uint8)
        if block:
            x, y, w, h, v = block
            f[y:y + h, x:x + w] = v
        if px:
            x, y, v = px
            f[y, x] = v
        return f

    cases = [(frame(125), 0, []), (frame(126), 3072, [(0, 0, 64, 48)]),
             (frame(74), 3072, [(0, 0, 64, 48)]), (frame(px=(30, 20, 255)), 0, []),
             (frame(block=(20, 12, 10, 10, 200)), 148, []),
             (frame(block=(16, 12, 30, 24, 200)), 904, [(14, 10, 34, 28)])]
    rows = _frame_rows([c[0] for c in cases])
    df = spark.createDataFrame(rows, "offset bigint, camera_id string, payload binary") \
        .withColumn("partition", F.lit(0))
    bgs = spark.createDataFrame([("cam", (48, 64, 1, bg_img.tobytes()))],
                                "camera_id string, background struct<height:int,width:int,"
                                "nChannels:int,data:binary>")
    d = FR.detect_motion(FR.decode_frames(df), bgs, with_regions=True)
    got = {r.offset: (r.changed_pixels, r.movement, [(g.x, g.y, g.w, g.h) for g in r.regions])
           for r in d.collect()}
    for i, (_, changed, boxes) in enumerate(cases):
        assert got[i] == (changed, changed > 0, boxes)


def test_gray_weights_and_missing_background(spark):
    px = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255]]], np.uint8)
    assert P.to_gray(px).tolist() == [[29, 150, 76]]
    rows = _frame_rows([np.zeros((2, 2, 3), np.uint8)])
    df = spark.createDataFrame(rows, "offset bigint, camera_id string, payload binary") \
        .withColumn("partition", F.lit(0))
    empty = spark.createDataFrame([], "camera_id string, background struct<height:int,width:int,"
                                      "nChannels:int,data:binary>")
    r = FR.detect_motion(FR.decode_frames(df), empty).collect()[0]
    assert r.error == "no_background" and r.movement is None and r.changed_pixels is None


def test_regions_nested_and_touching():
    m = np.zeros((48, 64), bool)
    m[5:40, 5:50] = True
    m[10:35, 10:45] = False
    m[15:30, 15:40] = True
    assert [b[:4] for b in P.regions(m, 0)] == [(5, 5, 45, 35)]
    m = np.zeros((48, 64), bool)
    m[0:20, 0:20] = True
    m[20:40, 20:44] = True
    assert [b[:4] for b in P.regions(m, 0)] == [(0, 0, 44, 40)]
    m = np.zeros((48, 64), bool)
    m[12:36, 8:38] = True
    assert P.regions(m, 0) == [(8, 12, 30, 24, 23.0 * 29)]


def test_preprocess_blur_off_is_gray(spark, sf01):
    images = FR.decode_frames(M.decode_frame_records(frame_records(spark, sf01)))
    off = FR.preprocess_frames(images, ksize=1).limit(20).collect()
    raw = {(r.partition, r.offset): r for r in images.where("error is null").collect()}
    for r in off:
        src = raw[(r.partition, r.offset)]
        img = np.frombuffer(bytes(src.data), np.uint8).reshape(src.height, src.width, 3)
        assert bytes(r.gray) == P.to_gray(img).tobytes()


def test_many_frames_of_one_size_need_little_room():
    """A thousand made-up frames in one batch."""
    frames = np.random.default_rng(2).integers(0, 256, (1000, 64, 64, 3), np.uint8)
    data, side = pd.Series([f.tobytes() for f in frames]), pd.Series([64] * len(frames))
    tracemalloc.start()
    try:
        gray = FR._gray_blur_udf(21).func(data, side, side)
        assert tracemalloc.get_traced_memory()[1] < 3 * frames.nbytes
    finally:
        tracemalloc.stop()
    assert gray[999] == P.blur(P.to_gray(frames[999])).tobytes()


def test_regions_of_many_frames_need_little_room():
    """A thousand made-up frames in one batch; a square moves in the last one."""
    frames = np.full((1000, 64, 64, 3), 90, np.uint8)
    frames[999, 10:50, 10:50] = 250
    data, side = pd.Series([f.tobytes() for f in frames]), pd.Series([64] * len(frames))
    still = pd.Series([bytes([90]) * 64 * 64] * len(frames))
    tracemalloc.start()
    try:
        found = FR._motion_udf(25, 21, 500.0, True).func(data, side, side, still, pd.Series([True] * len(frames)))
        assert tracemalloc.get_traced_memory()[1] < 3 * frames.nbytes
    finally:
        tracemalloc.stop()
    assert [len(r) for r in found["regions"]] == [0] * 999 + [1]
