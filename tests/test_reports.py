"""Camera reports and clip catalogues against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of, sql_rows
from framewise.operators import clips_sql as CQ
from framewise.operators import reports_sql as Q
from framewise.plans import camera, clips

CASES = [
    ("filter_moving", camera.filter_moving, Q.FILTER_MOVING_SQL),
    ("dedupe_camera_frames", camera.dedupe_camera_frames, Q.DEDUPE_CAMERA_FRAMES_SQL),
    ("hourly_motion_profile", camera.hourly_motion_profile, Q.HOURLY_MOTION_PROFILE_SQL),
    ("busiest_cameras", camera.busiest_cameras, Q.BUSIEST_CAMERAS_SQL),
    ("camera_daily_activity", camera.camera_daily_activity, Q.CAMERA_DAILY_ACTIVITY_SQL),
    ("session_reason_mix", camera.session_reason_mix, Q.SESSION_REASON_MIX_SQL),
    ("duration_distribution", camera.duration_distribution, Q.DURATION_DISTRIBUTION_SQL),
    ("session_counters", camera.session_counters, Q.SESSION_COUNTERS_SQL),
    ("session_gaps", camera.session_gaps, Q.SESSION_GAPS_SQL),
    ("camera_silences", camera.camera_silences, Q.CAMERA_SILENCES_SQL),
    ("label_session_frames", camera.label_session_frames, Q.LABEL_SESSION_FRAMES_SQL),
    ("clip_catalog", clips.clip_catalog, CQ.CLIP_CATALOG_SQL),
    ("clip_validation", clips.clip_validation, CQ.CLIP_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, fn, sql):
    assert_same_rows(rows_of(fn(spark, sf01)), sql_rows(sf01, sql))


@pytest.mark.parametrize("name,fn,sql", CASES[:11], ids=[c[0] for c in CASES[:11]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name, fn, sql):
    import os
    folder = os.path.join(data_root, "odd")
    assert_same_rows(rows_of(fn(spark, folder)), sql_rows(folder, sql))


def test_approximate_quantiles_within_rank_error(spark, sf01):
    from framewise.operators import sessions as S
    from framewise.operators.sampling import sample_camera_frames
    from framewise.sources.tables import camera_frames

    sess = S.sessionize_capped(sample_camera_frames(camera_frames(spark, sf01))).collect()
    per = {}
    for r in sess:
        per.setdefault(r.camera_id, []).append(r.duration)
    got = {r.camera_id: r for r in camera.approx_duration_quantiles(spark, sf01).collect()}
    assert set(got) == set(per)
    for cam, d in per.items():
        d.sort()
        n = len(d)
        assert got[cam].sessions == n
        for q, v in ((0.5, got[cam].p50), (0.9, got[cam].p90), (0.99, got[cam].p99)):
            import math
            exact = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(d) if x == v]
            assert positions and min(abs(p - exact) for p in positions) <= 0.01 * n + 1e-9


def test_approximate_active_cameras_within_five_percent(spark, sf01):
    from framewise.operators.reports import utc_hour
    from framewise.operators.sampling import sample_camera_frames
    from framewise.sources.tables import camera_frames

    s = sample_camera_frames(camera_frames(spark, sf01)).where("movement")
    exact = {r.hour: r.n for r in s.groupBy(utc_hour(F.col("event_time")).alias("hour"))
             .agg(F.count_distinct("camera_id").alias("n")).collect()}
    got = {r.hour: r.active_cameras for r in camera.approx_active_cameras(spark, sf01).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n


def test_format_sessions_sentences(spark, sf01):
    import json
    rows = camera.format_sessions(spark, sf01).collect()
    assert rows
    for r in rows:
        head, _, body = r.message.partition("Here are the details: ")
        d = json.loads(body)
        assert d["session_id"] == r.session_id
        if d["reason"] == "inactivity":
            assert head == "End session since no movement detected for 60 seconds. "
        else:
            assert head == "End session since max duration of 120 seconds reached. "


def test_motion_anomalies_scores(spark, sf01):
    import statistics
    rows = camera.motion_anomalies(spark, sf01).collect()
    sess = camera.gap_sessions(spark, sf01).count()
    assert len(rows) == sess
    for r in rows:
        if r.duration_score is not None:
            assert (abs(r.duration_score) > 3.5 or r.hour_share < 0.01) == r.anomalous
    per = {}
    for r in rows:
        per.setdefault(r.camera_id, []).append(r.duration)
    for r in rows[:20]:
        d = sorted(per[r.camera_id])
        assert d[0] <= r.median_duration <= d[-1]
        assert abs(statistics.median_low(d) - r.median_duration) <= max(d) - min(d)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_camera_uptime_daily_matches_sql(spark, data_root, table_set):
    import os
    folder = os.path.join(data_root, table_set)
    assert_same_rows(rows_of(camera.camera_uptime_daily(spark, folder)),
                     sql_rows(folder, Q.CAMERA_UPTIME_DAILY_SQL))


def test_camera_uptime_splits_silences_at_midnight(spark):
    import datetime as dt

    from framewise.operators import reports as R

    day0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    def at(d, s):
        return day0 + dt.timedelta(days=d, seconds=s)

    # Made-up frames: a repeated row, two frames in one second, a silence
    # over two midnights, and a silence ending exactly at midnight.
    rows = [("cam", 1, at(0, 10), 1.0, True), ("cam", 1, at(0, 10), 1.0, True),
            ("cam", 2, at(0, 10.5), 1.0, False), ("cam", 3, at(0, 86_000), 1.0, False),
            ("cam", 4, at(2, 100), 1.0, True), ("cam", 5, at(2, 86_330), 1.0, True),
            ("cam", 6, at(3, 0), 1.0, True), ("cam", 7, None, 1.0, True)]
    df = spark.createDataFrame(rows, "camera_id string, frame_id bigint, event_time timestamp, "
                                     "frame_rate double, movement boolean")
    got = {r.day.isoformat(): r for r in R.camera_uptime_daily(df).collect()}
    assert sorted(got) == ["2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04"]
    d1, d2, d3, d4 = (got[k] for k in sorted(got))
    assert (d1.frames, d1.covered_seconds, d1.silences) == (3, 2, 2)
    assert d1.silent_seconds == pytest.approx((86_000 - 10.5) + 400)
    assert d1.longest_silence == pytest.approx(2 * 86_400 + 100 - 86_000)
    assert (d2.frames, d2.silences, d2.silent_seconds, d2.first_time) == (0, 0, 86_400.0, None)
    assert (d3.frames, d3.silences) == (2, 2)
    assert d3.silent_seconds == pytest.approx(100 + (86_330 - 100) + 70)
    assert (d4.frames, d4.silences, d4.silent_seconds) == (1, 0, 0.0)


def test_site_overlaps_match_brute_force(spark):
    import datetime as dt
    import random

    from framewise.operators import reports as R

    rnd = random.Random(11)
    base = 1_767_222_000  # seconds; sessions run over several UTC hours
    # Made-up capped sessions: whole-second ends, touching and nested
    # sessions, a single-camera site, and one-frame sessions.
    rows = []
    for cam in ["north-gate-00001", "north-gate-00002", "north-gate-00017", "lobby-00003",
                "north-gate"]:
        t = base + rnd.randint(0, 50)
        for _ in range(25):
            start = t + rnd.choice([0, 1, 30, 61, 200])
            end = start + rnd.choice([0, 0, 5, 59, 119])
            rows.append((cam, start, end))
            t = end + 1
    df = spark.createDataFrame(
        [(c, dt.datetime.fromtimestamp(s, dt.timezone.utc), dt.datetime.fromtimestamp(e, dt.timezone.utc))
         for c, s, e in rows], "camera_id string, start_time timestamp, end_time timestamp")
    got = sorted((r.site, int(r.start_time.timestamp()), int(r.end_time.timestamp()),
                  r.peak_cameras, r.sessions) for r in R.site_overlaps(df).collect())

    exp = []
    sites = {}
    for c, s, e in rows:
        sites.setdefault(c.rsplit("-", 1)[0] if c.rsplit("-", 1)[-1].isdigit() else c, []).append((s, e))
    for site, spans in sites.items():
        lo, hi = min(s for s, _ in spans), max(e for _, e in spans)
        run = []
        for k in range(2 * lo, 2 * hi + 2):
            t = k / 2
            n = sum(1 for s, e in spans if s <= t <= e)
            if n >= 2:
                run.append((t, n))
                continue
            if run:
                a, b = run[0][0], run[-1][0]
                exp.append((site, int(a), int(b), max(n for _, n in run),
                            sum(1 for s, e in spans if s <= b and e >= a)))
                run = []
    assert len(exp) > 5
    assert got == sorted(exp)


def test_site_overlaps_from_frames_match_sql(spark):
    import datetime as dt
    import random

    import duckdb
    import pyarrow as pa

    from compare import norm
    from framewise.operators import reports as R
    from framewise.operators import sessions as S
    from framewise.operators.sampling import sample_camera_frames

    rnd = random.Random(5)
    t0 = dt.datetime(2026, 1, 2, 23, 30, tzinfo=dt.timezone.utc)
    # Made-up edge-device frames: four cameras of one site and one elsewhere,
    # moving in bursts that overlap across midnight, with repeated rows.
    rows = []
    for cam in ["dock-00001", "dock-00002", "dock-00003", "dock", "gate-00001"]:
        t = rnd.uniform(0, 40)
        fid = 0
        while t < 5400:
            for _ in range(rnd.randint(1, 8)):
                rows.append((cam, fid, t0 + dt.timedelta(seconds=t), 5.0, rnd.random() < 0.8))
                fid += 1
                t += rnd.uniform(0.3, 3)
            t += rnd.choice([5, 50, 70, 150])
    rows += rows[:5]
    table = pa.table({"camera_id": [r[0] for r in rows], "frame_id": [r[1] for r in rows],
                      "event_time": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
                      "frame_rate": [r[3] for r in rows], "movement": [r[4] for r in rows]})
    df = spark.createDataFrame(table.to_pandas(), "camera_id string, frame_id bigint, "
                               "event_time timestamp, frame_rate double, movement boolean")
    got = sorted(tuple(norm(x) for x in r) for r in
                 R.site_overlaps(S.sessionize_capped(sample_camera_frames(df))).collect())
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("camera_frames", table)
    exp = sorted(tuple(norm(x) for x in r)
                 for r in con.execute(Q.SESSION_OVERLAP_BY_SITE_SQL).fetchall())
    assert len(exp) > 5 and {r[0] for r in exp} == {"dock"}
    assert_same_rows(got, exp)


def test_an_event_of_many_minutes_is_unusual(spark):
    """Made-up movement: ten events of ten seconds or so, and one of ten minutes."""
    import datetime as dt

    from framewise.operators.reports import motion_anomalies

    start = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    seconds = [200 * k + s for k in range(10) for s in range(9 + k % 3)] + [2500 + s for s in range(600)]
    frames = spark.createDataFrame([("a", i, start + dt.timedelta(seconds=s), 1.0, True) for i, s in enumerate(seconds)],
                                   "camera_id string, frame_id long, event_time timestamp, frame_rate double, movement boolean")
    found = {r.duration: "duration" in r.why for r in motion_anomalies(frames).collect()}
    assert found.pop(599.0) and not any(found.values())
