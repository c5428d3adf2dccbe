"""Streaming sessionizers: one stateful processor per camera, driven by event time.

The processor keeps a constant-size state per camera, (start, last, count)
plus the start event time for until-still sessions, and one event-time
timer at the open session's deadline. Rows of a micro-batch are sorted by
(event_time, frame_id) and the deadline is tested before each row, exactly
as in batch; a timer closes a session whose deadline the watermark has
passed without any later frame, so still cameras close their sessions too.

The input is the stream of sampled frames: windows reach the processor in
order because the sampling aggregate emits each window once, when the
watermark passes it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

SESSION_SCHEMA = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("events_processed", T.LongType()),
])

_STATE = T.StructType([
    T.StructField("start_us", T.LongType()),
    T.StructField("last_us", T.LongType()),
    T.StructField("max_sec", T.LongType()),
    T.StructField("count", T.LongType()),
])

_COLUMNS = [f.name for f in SESSION_SCHEMA.fields]


def _sid(camera: str, policy: str, start_us: int) -> str:
    return hashlib.sha256(f"{camera}|{policy}|{start_us}".encode("utf-8")).hexdigest()


def _ts(us: int) -> pd.Timestamp:
    return pd.Timestamp(us, unit="us", tz="UTC")


class SessionProcessor(StatefulProcessor):
    """Until-still or capped sessions of one camera's sampled frames.

    policy 'until_still': a still frame closes the session as
    movement_stopped; a frame `gap` or more seconds after the latest moving
    second closes it as inactivity. policy 'capped': still frames only
    advance time; the deadline is min(last + gap, start + cap).
    """

    def __init__(self, policy: str, gap: int, cap: int | None = None, id_policy: str | None = None):
        self.policy = policy
        self.gap = gap
        self.cap = cap
        self.id_policy = id_policy or policy

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("session", _STATE)

    # -- rules ---------------------------------------------------------
    def _deadline(self, st) -> int:
        start_sec = st[0] // 1_000_000
        if self.policy == "capped":
            return min(st[2] + self.gap, start_sec + self.cap)
        return st[2] + self.gap

    def _row(self, camera: str, st, reason: str | None = None):
        start_us, last_us, max_sec, count = st
        if self.policy == "capped":
            start_sec = start_us // 1_000_000
            reason = "max_duration" if start_sec + self.cap <= max_sec + self.gap else "inactivity"
            s_us, e_us = start_sec * 1_000_000, max_sec * 1_000_000
        else:
            s_us, e_us = start_us, last_us
        return (camera, _sid(camera, self.id_policy, s_us), reason, _ts(s_us), _ts(e_us),
                (e_us - s_us) / 1e6, int(count))

    def _set_timer(self, old, new) -> None:
        if old is not None:
            for t in self.handle.listTimers():
                self.handle.deleteTimer(t)
        if new is not None:
            self.handle.registerTimer(self._deadline(new) * 1000)

    # -- callbacks -----------------------------------------------------
    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        camera = key[0]
        frames = pd.concat(list(rows), ignore_index=True)
        frames = frames.sort_values(["event_us", "frame_id"], kind="mergesort")
        st = tuple(self.state.get()) if self.state.exists() else None
        before = st
        out = []
        for us, mv in zip(frames["event_us"].tolist(), frames["moving"].tolist()):
            sec = us // 1_000_000
            if st is not None and sec >= self._deadline(st):
                out.append(self._row(camera, st, "inactivity"))
                st = None
            if mv:
                st = (us, us, sec, 1) if st is None else (st[0], us, sec, st[3] + 1)
            elif st is not None and self.policy == "until_still":
                out.append(self._row(camera, st, "movement_stopped"))
                st = None
        if st is None:
            if before is not None:
                self.state.clear()
        else:
            self.state.update(st)
        self._set_timer(before, st)
        yield pd.DataFrame(out, columns=_COLUMNS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        camera = key[0]
        out = []
        if self.state.exists():
            st = tuple(self.state.get())
            wm_ms = timerValues.getCurrentWatermarkInMs()
            if self._deadline(st) * 1000 <= wm_ms or expiredTimerInfo is not None:
                out.append(self._row(camera, st, "inactivity"))
                self.state.clear()
        yield pd.DataFrame(out, columns=_COLUMNS)

    def close(self) -> None:
        pass


def sessionize_stream(sampled: DataFrame, policy: str, gap: int, cap: int | None = None,
                      moving_col: str = "movement", id_policy: str | None = None) -> DataFrame:
    """Append-mode sessions of a sampled, watermarked stream of frames."""
    from pyspark.sql import functions as F

    rows = sampled.select(
        "camera_id", "sample_time", F.unix_micros("event_time").alias("event_us"), "frame_id",
        F.coalesce(F.col(moving_col), F.lit(False)).alias("moving"))
    return rows.groupBy("camera_id").transformWithStateInPandas(
        statefulProcessor=SessionProcessor(policy, gap, cap, id_policy),
        outputStructType=SESSION_SCHEMA, outputMode="Append", timeMode="EventTime")
