"""Frame record decoding, quarantine, copies, descriptions and lateness against plain Python."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import record_model as RM
from framewise.operators import messages as M
from framewise.sources.tables import frame_records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def recs(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    df = frame_records(spark, folder)
    return df, df.collect()


def test_decode_and_quarantine_match_model(recs):
    df, rows = recs
    exp_good, exp_bad = {}, {}
    for r in rows:
        reason, f = RM.decode(r.value)
        k = (r.partition, r.offset)
        if reason:
            exp_bad[k] = (RM.camera(r.key), reason)
        else:
            exp_good[k] = (RM.camera(r.key), f["frame_id"], f["event_us"], f["frame_rate"],
                           f["payload"], f["movement"])
    good = {(r.partition, r.offset): (r.camera_id, r.frame_id, r.u, r.frame_rate, bytes(r.payload),
                                      r.movement)
            for r in M.decode_frame_records(df).withColumn("u", F.unix_micros("event_time")).collect()}
    bad = {(r.partition, r.offset): (r.camera_id, r.reason) for r in M.quarantine_records(df).collect()}
    assert good == exp_good
    assert bad == exp_bad


def test_bad_rows_are_rejected_with_the_first_reason(spark):
    # Made-up record values covering each rejection rule.
    good = json.dumps({"timestamp": 1704067200.25, "frame_id": 0, "frame_rate": 25.0,
                       "frame_bytes": "AAEAAQADZGRk", "movement": 1}).encode()
    cases = [
        (None, None),
        (b"{\"timestamp\": 1", "bad_json"),
        (b"[1, 2]", "bad_json"),
        (b"\xff\xfe", "bad_json"),
        (json.dumps({"frame_id": 0, "frame_bytes": "AAAA"}).encode(), "missing_field"),
        (json.dumps({"timestamp": "1", "frame_id": 0, "frame_bytes": "AAAA"}).encode(), "missing_field"),
        (json.dumps({"timestamp": 1.0, "frame_id": 0, "frame_bytes": "AA A"}).encode(), "bad_base64"),
        (json.dumps({"timestamp": 1.0, "frame_id": 0, "frame_bytes": "AAA"}).encode(), "bad_base64"),
        (json.dumps({"timestamp": 1.0, "frame_id": 0, "frame_bytes": "AAA\n"}).encode(), "bad_base64"),
        (json.dumps({"timestamp": 1.0, "frame_id": 0, "frame_bytes": "A==="}).encode(), "bad_base64"),
        (good, "ok"),
    ]
    rows = [(None, v, "camera-frames", 0, i, None, 0) for i, (v, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                     "offset bigint, timestamp timestamp, timestampType int")
    got = {r.offset: r.reason for r in M.quarantine_records(df).collect()}
    for i, (_, want) in enumerate(cases):
        if want == "ok":
            assert i not in got
        else:
            assert got[i] == (want or "null_value")
    d = M.decode_frame_records(df).collect()
    assert len(d) == 1 and d[0].camera_id == "video" and d[0].movement is True
    assert bytes(d[0].payload) == bytes([0, 1, 0, 1, 0, 3, 100, 100, 100])


def test_encode_round_trip(spark, sf01):
    df = frame_records(spark, sf01)
    dec = M.decode_frame_records(df)
    enc = M.encode_messages(dec)
    assert enc.where(F.col("value").cast("string").contains("\n")).count() == 0
    back = M.decode_frame_records(enc.select(
        "key", "value", F.lit("t").alias("topic"), "partition", "offset",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")))
    j = back.alias("b").join(dec.alias("a"), ["partition", "offset"])
    ok = j.where("a.payload = b.payload and a.frame_id = b.frame_id and a.camera_id = b.camera_id"
                 " and a.frame_rate <=> b.frame_rate and a.movement <=> b.movement"
                 " and abs(unix_micros(a.event_time) - unix_micros(b.event_time)) <= 1")
    assert ok.count() == dec.count() == back.count()


def test_copies_match_model(recs):
    df, rows = recs
    groups = defaultdict(list)
    for r in rows:
        reason, f = RM.decode(r.value)
        if reason is None:
            groups[(RM.camera(r.key), bytes(r.value))].append((r.timestamp, r.partition, r.offset, f))
    exp_dupes, exp_keep = set(), set()
    for (cam, _), g in groups.items():
        ts, p, o, f = min(g, key=lambda x: (x[0], x[1], x[2]))
        exp_keep.add((p, o))
        if len(g) >= 2:
            exp_dupes.add((cam, f["frame_id"], len(g), p, o))
    keep = {(r.partition, r.offset) for r in M.dedupe_frame_records(df).collect()}
    dupes = {(r.camera_id, r.frame_id, r.copies, r.first_partition, r.first_offset)
             for r in M.duplicate_frame_records(df).collect()}
    assert keep == exp_keep
    assert dupes == exp_dupes


def test_describe_frames_text(recs):
    df, rows = recs
    exp = {}
    for r in rows:
        reason, f = RM.decode(r.value)
        if reason is None:
            rate = "None" if f["frame_rate"] is None else np.format_float_positional(
                f["frame_rate"], unique=True, trim="0")
            ts = np.format_float_positional(f["ts"], unique=True, trim="0")
            n = len(f["payload"])
            exp[(r.partition, r.offset)] = (n, f"Received Frame {f['frame_id']} (fps={rate}) at {ts} "
                                               f"with shape ({n},)")
    got = {(r.partition, r.offset): (r.payload_bytes, r.description)
           for r in M.describe_frames(df).collect()}
    assert got == exp


def test_field_census_sums(recs):
    df, rows = recs
    exp = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for r in rows:
        if r.value is None:
            continue
        try:
            obj = json.loads(r.value.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        c = exp[RM.camera(r.key)]
        c[0] += 1
        if "movement" not in obj:
            c[1] += 1
        elif obj["movement"] is None:
            c[2] += 1
        elif isinstance(obj["movement"], bool):
            c[3] += 1
        elif isinstance(obj["movement"], (int, float)):
            c[4] += 1
        else:
            c[5] += 1
    got = {r.camera_id: [r.messages, r.movement_absent, r.movement_null, r.movement_boolean,
                         r.movement_number, r.movement_other]
           for r in M.message_field_census(df).collect()}
    assert got == dict(exp)


def test_late_records_match_brute_force(recs):
    df, rows = recs
    dec = []
    for r in rows:
        reason, f = RM.decode(r.value)
        if reason is None:
            ts = int(r.timestamp.timestamp() * 1_000_000 + 0.5) if r.timestamp else None
            dec.append((ts, r.partition, r.offset, f["event_us"]))
    for delay in (0.0, 60.0):
        exp = set()
        for ts, p, o, et in dec:
            earlier = [e for t, _, _, e in dec if t < ts]
            if not earlier:
                continue
            mark = max(earlier) - int(delay * 1_000_000)
            if mark >= (et // 1_000_000 + 1) * 1_000_000:
                exp.add((p, o, mark, (mark - et) / 1e6))
        got = {(r.partition, r.offset, r.w, round(r.behind_seconds, 6))
               for r in M.late_frame_records(df, delay).withColumn(
                   "w", F.unix_micros("watermark")).collect()}
        assert got == {(p, o, m, round(b, 6)) for p, o, m, b in exp}


def test_late_records_in_bursts_match_brute_force(spark):
    import datetime as dt
    import random

    rnd = random.Random(7)
    base = 1_767_225_599_000_000  # one second before a UTC hour boundary
    # Made-up deliveries: bursts sharing one broker timestamp, several in one
    # second, and gaps across hour boundaries; event times wander around.
    broker = []
    for i in range(60):
        t = base + rnd.choice([0, 1, 2, 999_999, 1_000_000, 3_600_000_000, 7_200_000_123])
        broker += [t] * rnd.choice([1, 1, 2, 5])
    rows, model = [], []
    for off, ts in enumerate(broker):
        et = ts - rnd.randint(-3_000_000, 5_000_000)
        value = json.dumps({"timestamp": et / 1e6, "frame_id": off, "frame_bytes": ""}).encode()
        when = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=ts)
        rows.append((b"cam", value, "camera-frames", off % 3, off, when, 0))
        model.append((ts, off % 3, off, int(et / 1e6 * 1_000_000)))
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                     "offset bigint, timestamp timestamp, timestampType int")
    exp = set()
    for ts, p, o, et in model:
        earlier = [e for t, _, _, e in model if t < ts]
        if earlier and max(earlier) >= (et // 1_000_000 + 1) * 1_000_000:
            exp.add((p, o, max(earlier)))
    got = {(r.partition, r.offset, r.w)
           for r in M.late_frame_records(df).withColumn("w", F.unix_micros("watermark")).collect()}
    assert exp and got == exp


def test_payloads_are_checked_once(spark):
    """The check of all characters of a payload stands once in the plan, whatever uses its result."""
    from framewise.streaming.jobs import RECORD_SCHEMA

    for with_payload in (True, False):
        parsed = M.parse_records(spark.createDataFrame([], RECORD_SCHEMA), with_payload)
        assert parsed._jdf.queryExecution().optimizedPlan().toString().count("[A-Za-z0-9+/]") == 1
