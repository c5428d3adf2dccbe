"""Object detection and traffic counts against plain Python over the same frames."""

from __future__ import annotations

import random

import numpy as np
import pytest

from framewise.functions import pixels as P
from framewise.operators import objects as O
from framewise.plans import streets
from framewise.sources.tables import object_detectors, street_frames


def positive_windows(gray: np.ndarray, weights: np.ndarray, bias: int) -> dict[tuple[int, int], int]:
    """(x, y) and score of all windows above 0, each summed up by itself."""
    h, w = weights.shape
    scores = {(x, y): int((gray[y:y + h, x:x + w].astype(np.int64) * weights).sum()) + bias
              for y in range(gray.shape[0] - h + 1) for x in range(gray.shape[1] - w + 1)}
    return {at: s for at, s in scores.items() if s > 0}


def counted(frames: list[tuple]) -> dict[tuple, tuple[int, int]]:
    """Objects and visible microseconds by camera, hour and label, following each camera from its first to its last frame."""
    group, boxes = {}, {}
    for camera in {f[0] for f in frames}:
        last = None
        for _, key, time, found in sorted((f for f in frames if f[0] == camera), key=lambda f: (f[2], f[1])):
            for n, b in enumerate(found):
                boxes[key, n], group[key, n] = (camera, time, b), (key, n)
                for m, a in enumerate(last[1] if last and time - last[2] <= 2_000_000 else []):
                    if a[0] == b[0] and set(range(a[1], a[1] + a[3])) & set(range(b[1], b[1] + b[3])) \
                            and set(range(a[2], a[2] + a[4])) & set(range(b[2], b[2] + b[4])):
                        old, new = group[last[0], m], group[key, n]
                        group = {k: new if v == old else v for k, v in group.items()}
            last = key, found, time
    out = {}
    for name in set(group.values()):
        times = [boxes[k][1] for k, v in group.items() if v == name]
        row = boxes[name][0], min(times) // 3_600_000_000, boxes[name][2][0]
        objects, visible = out.get(row, (0, 0))
        out[row] = objects + 1, visible + max(times) - min(times)
    return out


def result(df) -> dict[tuple, tuple[int, int]]:
    return {(r.camera_id, r.at, r.label): (r.objects, round(r.visible_seconds * 1_000_000))
            for r in df.selectExpr("*", "unix_seconds(hour) div 3600 at").collect()}


BOX_TYPE = "array<struct<label string, x int, y int, width int, height int, score bigint>>"


def table(spark, frames):
    return spark.createDataFrame(
        [(key, camera, time, [(*b, 1) for b in found]) for camera, key, time, found in frames],
        f"frame_key long, camera_id string, time long, boxes {BOX_TYPE}") \
        .selectExpr("frame_key", "camera_id", "timestamp_micros(time) event_time", "boxes")


def test_boxes_are_the_best_windows(spark, sf01):
    frames = {r.frame_key: r for r in street_frames(spark, sf01).collect()}
    detectors = [d for d in object_detectors(spark, sf01).collect() if len(d.weights) == d.height * d.width]
    found = {}
    for r in streets.detect_objects(spark, sf01).collect():
        found.setdefault((r.frame_key, r.label), {})[r.x, r.y] = r.score
    assert found
    for key, f in list(frames.items())[::4]:
        gray = P.to_gray(np.frombuffer(f.data, np.uint8).reshape(f.height, f.width, 3))
        for d in (d for d in detectors if d.camera_id == f.camera_id and f.height < 100):
            windows = positive_windows(gray, np.array(d.weights).reshape(d.height, d.width), d.bias)
            boxes = found.get((key, d.label), {})
            assert all(windows[at] == s for at, s in boxes.items())

            def half(a, b):
                return 2 * max(d.width - abs(a[0] - b[0]), 0) * max(d.height - abs(a[1] - b[1]), 0) >= d.width * d.height
            assert not any(half(a, b) for a in boxes for b in boxes if a != b)
            assert all(any(half(at, b) and boxes[b] >= s for b in boxes) for at, s in windows.items())


def test_damaged_frames_and_detectors_are_left_out(spark):
    pixels = bytes([0, 0, 0, 200, 200, 200] * 2)
    frames = spark.createDataFrame(
        [(1, "a", None, 2, 2, 3, pixels), (2, "a", None, 2, 2, 3, pixels[:5]), (3, "b", None, 2, 2, 3, pixels),
         (4, "a", None, None, 2, 3, pixels), (5, "a", None, 2, 2, 1, pixels)],
        "frame_key long, camera_id string, event_time timestamp, height int, width int, nChannels int, data binary")
    detectors = spark.createDataFrame(
        [("a/car", "a", "car", 2, 1, [1, 1], -300), ("a/bus", "a", "bus", 2, 2, [1], 5), ("a/person", "a", "person", 3, 1, [1] * 3, 5)],
        "detector_id string, camera_id string, label string, height int, width int, weights array<int>, bias long")
    for limit in (None, 0):
        rows = {r.frame_key: [tuple(b) for b in r.boxes] for r in O.detect_objects(frames, detectors, limit).collect()}
        assert rows == {1: [("car", 1, 0, 1, 2, 100)], 3: []}


@pytest.mark.parametrize("seed", range(3))
def test_counts_equal_a_walk_over_all_frames(spark, seed):
    draw, frames, time = random.Random(seed), [], 1_772_409_480_000_000
    for key in range(700):
        time += draw.choice([0, 250_000, 700_000, 1_000_000, 2_000_000, 2_000_001] if key % 50 else [90_000_000])
        found = [(draw.choice(["car", "bus"]), draw.randrange(40), draw.randrange(9), 12, 6) for _ in range(draw.choice([0, 1, 1, 2, 3]))]
        frames.append((draw.choice("aaab"), key, time, found))
    assert result(O.count_objects(table(spark, frames))) == counted(frames)


def test_an_object_in_sight_for_long_counts_once(spark):
    start = 1_772_409_540_000_000
    frames = [("a", key, start + key * 1_500_000, [("car", 5, 5, 10, 10)]) for key in range(400)]
    twice = frames + [("a", key + 1000, time, found) for _, key, time, found in frames[::7]]
    for rows in (frames, twice):
        assert result(O.count_objects(table(spark, rows))) == {("a", start // 3_600_000_000, "car"): (1, 399 * 1_500_000)}
    assert result(O.count_objects(table(spark, []))) == {}


def test_stored_street_frames(spark, sf01):
    boxes = {}
    for r in streets.detect_objects(spark, sf01).collect():
        boxes.setdefault(r.frame_key, []).append((r.label, r.x, r.y, r.width, r.height))
    whole = street_frames(spark, sf01).where("length(data) = height * width * 3 and event_time is not null")
    frames = [(r.camera_id, r.frame_key, r.time, boxes.get(r.frame_key, []))
              for r in whole.selectExpr("camera_id", "frame_key", "unix_micros(event_time) time").collect()]
    assert result(streets.street_counts(spark, sf01)) == counted(frames)
