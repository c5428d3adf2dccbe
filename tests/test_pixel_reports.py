"""Reports on pixel detections against brute-force recomputation in plain Python.

Detections, regions and decoded records are checked elsewhere against
NumPy and SQL; here the reports built on them are recomputed row by row from
those verified rows and compared with the Spark jobs.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import models
from compare import assert_same_rows, norm, rows_of
from framewise.plans import consumers, pixels, records

HOUR_US = 3_600_000_000


# sf0.1 is the smallest table set whose frames show many large regions.
@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def base(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    dec = {(r.partition, r.offset): (r.camera_id, r.frame_id, r.u, r.movement)
           for r in records.decode_frame_records(spark, folder)
           .withColumn("u", F.unix_micros("event_time")).collect()}
    img = {(r.partition, r.offset): r for r in pixels.decode_frames(spark, folder).collect()}
    det = {(r.partition, r.offset): (r.changed_pixels, r.movement, r.error)
           for r in pixels.detect_motion(spark, folder).collect()}
    regs = defaultdict(list)
    for r in pixels.motion_regions(spark, folder).collect():
        regs[(r.partition, r.offset)].append((r.x, r.y, r.w, r.h, r.area))
    return folder, dec, img, det, regs


def _sampled(dec):
    """Latest decoded record per camera and second: greatest (time, frame id, partition, offset)."""
    best = {}
    for (p, o), (cam, fid, t, mv) in dec.items():
        k = (cam, t // 1_000_000)
        if k not in best or (t, fid, p, o) > best[k][0]:
            best[k] = ((t, fid, p, o), (p, o))
    return [v[1] for v in best.values()]


def test_changed_pixel_stats(spark, base):
    folder, dec, img, det, _ = base
    groups = defaultdict(list)
    for k, (changed, moving, error) in det.items():
        if error is None:
            cam, _, t, _ = dec[k]
            groups[(cam, t // HOUR_US * HOUR_US)].append(
                (changed, moving, changed == img[k].height * img[k].width))
    exp = sorted(((cam, hour, len(v), sum(1 for _, m, _ in v if m),
                   sum(c for c, _, _ in v) / len(v), max(c for c, _, _ in v),
                   sum(1 for _, _, f in v if f)) for (cam, hour), v in groups.items()), key=repr)
    assert exp
    got = rows_of(pixels.changed_pixel_stats(spark, folder))
    assert_same_rows(sorted(got, key=repr), exp)


def test_region_area_stats_and_heatmap(spark, base):
    folder, dec, img, _, regs = base
    per = defaultdict(list)
    cells = defaultdict(list)
    for k, rs in regs.items():
        cam = dec[k][0]
        for x, y, w, h, area in rs:
            per[cam].append((k, w * h, area))
            cx, cy = x + w / 2, y + h / 2
            cell = (min(int(np.floor(4 * cx / img[k].width)), 3),
                    min(int(np.floor(4 * cy / img[k].height)), 3))
            cells[(cam, *cell)].append(area)
    exp = sorted(((cam, len({k for k, _, _ in v}), len(v), sum(a for _, _, a in v) / len(v),
                   max(a for _, _, a in v), sum(b for _, b, _ in v) / len(v))
                  for cam, v in per.items()), key=repr)
    assert exp
    assert_same_rows(sorted(rows_of(pixels.region_area_stats(spark, folder)), key=repr), exp)
    exp = sorted(((cam, cx, cy, len(v), sum(v) / len(v)) for (cam, cx, cy), v in cells.items()),
                 key=repr)
    assert_same_rows(sorted(rows_of(pixels.motion_heatmap(spark, folder)), key=repr), exp)


def test_annotated_frames_draw_boxes_only(spark, base):
    folder, _, img, det, regs = base
    got = {(r.partition, r.offset): r for r in pixels.annotate_frames(spark, folder).collect()}
    assert set(got) == {k for k, (_, _, e) in det.items() if e is None}
    green = np.array([0, 255, 0], dtype=np.uint8)
    for k, r in got.items():
        h, w = img[k].height, img[k].width
        orig = np.frombuffer(bytes(img[k].data), np.uint8).reshape(h, w, 3)
        out = np.frombuffer(bytes(r.annotated), np.uint8).reshape(h, w, 3)
        boxes = regs.get(k, [])
        assert r.boxes == len(boxes)
        rows, cols = np.mgrid[0:h, 0:w]
        near = np.zeros((h, w), dtype=bool)
        for x, y, bw, bh, _ in boxes:
            xa, xb, ya, yb = x, x + bw, y, y + bh
            in_x = (cols >= xa - 1) & (cols <= xb + 1)
            in_y = (rows >= ya - 1) & (rows <= yb + 1)
            near |= in_y & ((abs(cols - xa) <= 1) | (abs(cols - xb) <= 1))
            near |= in_x & ((abs(rows - ya) <= 1) | (abs(rows - yb) <= 1))
            outline = (((rows == ya) | (rows == yb)) & (cols >= xa) & (cols <= xb)) | \
                      (((cols == xa) | (cols == xb)) & (rows >= ya) & (rows <= yb))
            assert (out[outline] == green).all()
        assert (out[~near] == orig[~near]).all()


def test_capped_pixel_sessions(spark, base):
    folder, dec, _, det, _ = base
    usable = []
    for k in _sampled(dec):
        changed, moving, error = det[k]
        if error is None:
            cam, fid, t, _ = dec[k]
            usable.append((cam, fid, t, None, moving))
    exp = sorted((tuple(norm(x) for x in r) for r in
                  models.capped(usable, 60, 120, policy="capped_pixels")), key=repr)
    assert exp
    got = sorted(rows_of(consumers.capped_pixel_sessions(spark, folder)), key=repr)
    assert_same_rows(got, exp)


def test_flag_vs_pixel_agreement(spark, base):
    folder, dec, _, det, _ = base
    per = defaultdict(lambda: [0, 0, 0, 0])
    for k in _sampled(dec):
        _, moving, error = det[k]
        cam, _, _, flag = dec[k]
        if error is None and flag is not None:
            per[cam][{(True, True): 0, (True, False): 1, (False, True): 2,
                      (False, False): 3}[(flag, moving)]] += 1
    exp = sorted(((cam, *v) for cam, v in per.items()), key=repr)
    assert exp
    got = sorted(rows_of(consumers.flag_vs_pixel_agreement(spark, folder)), key=repr)
    assert got == exp


def test_session_region_summary(spark, base):
    folder, dec, _, det, regs = base
    frames = defaultdict(list)
    for k in _sampled(dec):
        if det[k][2] is None:
            cam, fid, t, _ = dec[k]
            frames[cam].append((t, fid, bool(det[k][1]), k))
    exp = []
    for cam, fs in frames.items():
        fs.sort()
        sessions, cur, latest = [], None, None
        for t, _, moving, k in fs:
            sec = t // 1_000_000
            if cur is not None and sec >= latest + 30:
                sessions.append(cur)
                cur = None
            if moving:
                if cur is None:
                    cur = (t, [])
                cur[1].append(k)
                latest = sec
            elif cur is not None:
                sessions.append(cur)
                cur = None
        if cur is not None:
            sessions.append(cur)
        for start, ks in sessions:
            areas = [a for k in ks for *_, a in regs.get(k, [])]
            exp.append((cam, models.sid(cam, "until_still", start), len(areas),
                        sum(1 for k in ks if regs.get(k)), max(areas) if areas else None))
    assert any(r[2] for r in exp)
    got = sorted(rows_of(consumers.session_region_summary(spark, folder)), key=repr)
    assert_same_rows(got, sorted(exp, key=repr))
