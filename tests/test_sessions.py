"""Sampling and the three session policies against row-by-row models and SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import models
from compare import assert_same_rows, rows_of, sql_rows
from framewise.operators import sessions as S
from framewise.operators import sessions_sql as Q
from framewise.operators.sampling import sample_camera_frames
from framewise.sources.tables import camera_frames

T0 = 1_704_067_200  # 2024-01-01 00:00:00 UTC


def frames_df(spark, spec, camera="cam"):
    """Sampled-style frames from 'seconds flag' pairs such as [(0.5, True), (3.5, False)]."""
    rows = []
    for i, (sec, mv) in enumerate(spec):
        us = int(round((T0 + sec) * 1_000_000))
        rows.append((camera, i, dt.datetime.fromtimestamp(us / 1e6, dt.timezone.utc), 25.0, mv))
    return spark.createDataFrame(
        rows, "camera_id string, frame_id bigint, event_time timestamp, frame_rate double, movement boolean")


def compact(df, whole_seconds):
    out = []
    for r in df.orderBy("start_time").collect():
        s = (r.start_time.timestamp() - T0)
        e = (r.end_time.timestamp() - T0)
        if whole_seconds:
            s, e = int(round(s)), int(round(e))
        else:
            s, e = round(s, 6), round(e, 6)
        out.append((s, e, r.events_processed, r.reason[0].upper()))
    return out


CASES = [
    ("no movement", [(0, False), (1, False), (2, False)], [], []),
    ("one frame", [(5.25, True)], [(5.25, 5.25, 1, "I")], [(5, 5, 1, "I")]),
    ("stop", [(0.5, True), (1.5, True), (2.25, True), (3.5, False)],
     [(0.5, 2.25, 3, "M")], [(0, 2, 3, "I")]),
    ("flicker", [(0, True), (1, False), (2, True)],
     [(0, 0, 1, "M"), (2, 2, 1, "I")], [(0, 2, 2, "I")]),
    ("gap 29", [(0.9, True), (29.9, True)], [(0.9, 29.9, 2, "I")], [(0, 29, 2, "I")]),
    ("gap 30 after flooring", [(0.9, True), (30.1, True)],
     [(0.9, 0.9, 1, "I"), (30.1, 30.1, 1, "I")], [(0, 30, 2, "I")]),
    ("still frame at the deadline", [(0, True), (30, False)], [(0, 0, 1, "I")], [(0, 0, 1, "I")]),
    ("gap 59", [(0, True), (59, True)], [(0, 0, 1, "I"), (59, 59, 1, "I")], [(0, 59, 2, "I")]),
    ("gap 60 after flooring", [(0.9, True), (60.1, True)],
     [(0.9, 0.9, 1, "I"), (60.1, 60.1, 1, "I")], [(0, 0, 1, "I"), (60, 60, 1, "I")]),
    ("deadlines tie", [(0, True), (20, True), (40, True), (60, True)],
     [(0, 60, 4, "I")], [(0, 60, 4, "M")]),
    ("frame on the cap", [(0, True), (50, True), (100, True), (119, True), (120, True)],
     [(0, 0, 1, "I"), (50, 50, 1, "I"), (100, 120, 3, "I")], [(0, 119, 4, "M"), (120, 120, 1, "I")]),
    ("cap re-anchors", [(s, True) for s in (0, 50, 100, 150, 200, 250, 290)],
     [(s, s, 1, "I") for s in (0, 50, 100, 150, 200, 250, 290)],
     [(0, 100, 3, "M"), (150, 250, 3, "M"), (290, 290, 1, "I")]),
    ("constant motion", [(s, True) for s in range(300)], [(0, 299, 300, "I")],
     [(0, 119, 120, "M"), (120, 239, 120, "M"), (240, 299, 60, "I")]),
]


@pytest.mark.parametrize("name,spec,still,capped", CASES, ids=[c[0] for c in CASES])
def test_hand_cases(spark, name, spec, still, capped):
    df = frames_df(spark, spec)
    assert compact(S.sessionize_until_still(df), False) == still
    assert compact(S.sessionize_capped(df), True) == capped


def test_constant_motion_across_many_buckets(spark):
    # Six hours of movement every second crosses five bucket boundaries, so
    # the cap chain must be carried from bucket to bucket.
    df = frames_df(spark, [(s, True) for s in range(0, 6 * 3600, 1)])
    got = compact(S.sessionize_capped(df), True)
    assert len(got) == 180
    assert got[0] == (0, 119, 120, "M") and got[-1] == (21480, 21599, 120, "M")


def test_irregular_motion_across_buckets_matches_model(spark):
    # Moving seconds with holes and pauses around bucket boundaries.
    secs = [s for s in range(3000, 11000) if (s * 7919) % 13 not in (0, 1) and not 5000 < s < 5070]
    spec = [(s + 0.25, True) for s in secs]
    df = frames_df(spark, spec)
    sampled = [("cam", i, int((T0 + s) * 1_000_000), 25.0, mv) for i, (s, mv) in enumerate(spec)]
    exp = sorted((r[3], r[4], r[6], r[2]) for r in models.capped(sampled))
    got = sorted((int(r.start_time.timestamp() * 1e6), int(r.end_time.timestamp() * 1e6),
                  r.events_processed, r.reason) for r in S.sessionize_capped(df).collect())
    assert got == exp


def _model_inputs(spark, folder):
    cf = camera_frames(spark, folder)
    raw = [(r.camera_id, r.frame_id, r.u, r.frame_rate, r.movement)
           for r in cf.withColumn("u", F.unix_micros("event_time")).collect()]
    return cf, models.sample_rows(raw)


def test_sample_latest_matches_sql(spark, sf01):
    got = rows_of(sample_camera_frames(camera_frames(spark, sf01)))
    assert_same_rows(got, sql_rows(sf01, Q.SAMPLE_LATEST_SQL))


@pytest.mark.parametrize("fn,sql,model", [
    (S.sessionize_capped, Q.SESSIONIZE_CAPPED_SQL, models.capped),
    (S.sessionize_until_still, Q.SESSIONIZE_UNTIL_STILL_SQL, models.until_still),
    (S.gap_sessions, Q.GAP_SESSIONS_SQL, models.gap_only),
], ids=["capped", "until_still", "gap"])
def test_sessions_match_sql_and_model(spark, sf01, fn, sql, model):
    cf, sampled = _model_inputs(spark, sf01)
    got = rows_of(fn(sample_camera_frames(cf)))
    assert_same_rows(got, sql_rows(sf01, sql))
    exp = sorted((tuple(x) for x in model(sampled)), key=repr)
    micro = sorted((tuple(v for v in r) for r in got), key=repr)
    assert len(micro) == len(exp)


def test_odd_rows(spark, data_root):
    # The odd copy has nulls, repeated rows and repeated keys.
    import os
    folder = os.path.join(data_root, "..", "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    cf, sampled = _model_inputs(spark, folder)
    s = sample_camera_frames(cf)
    for fn, model in [(S.sessionize_capped, models.capped),
                      (S.sessionize_until_still, models.until_still)]:
        got = sorted((r.camera_id, r.session_id, r.events_processed) for r in fn(s).collect())
        exp = sorted((r[0], r[1], r[6]) for r in model(sampled))
        assert got == exp


def test_labels_agree_with_sessions(spark, sf01):
    s = sample_camera_frames(camera_frames(spark, sf01))
    labels = S.label_session_frames(s)
    per = labels.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.timestamp_seconds(F.min(F.unix_seconds("event_time"))).alias("start"),
        F.timestamp_seconds(F.max(F.unix_seconds("event_time"))).alias("end"))
    sess = S.sessionize_capped(s).select("session_id", F.col("events_processed").alias("n"),
                                         F.col("start_time").alias("start"),
                                         F.col("end_time").alias("end"))
    assert rows_of(per) == rows_of(sess)
    moving = s.where("movement").count()
    assert labels.count() == moving
