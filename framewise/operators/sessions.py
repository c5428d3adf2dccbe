"""Motion sessions over sampled frames.

Three policies group a camera's sampled frames into sessions:

* until-still: a session ends at the first still frame, or when a frame
  comes `gap` whole seconds or more after its latest movement;
* capped: still frames are ignored; a session ends `gap` seconds after its
  last movement or `cap` seconds after its first, whichever comes first;
* gap: moving frames grouped until `gap` seconds pass without movement,
  with no cap.

Sampling leaves at most one frame per camera and second, so a camera's
timeline cut into fixed buckets of `BUCKET_SECONDS` holds a bounded number
of rows per bucket. Every step runs per (camera, bucket); what crosses a
bucket boundary is carried through a small per-bucket summary table. A camera
holding a large share of all rows is therefore spread over many tasks
instead of being scanned by one.

The capped policy is sequential: each session's start depends on where the
previous one ended. Within a bucket that dependency is resolved by a
vectorised pass; across buckets only the start of the open session is
carried, and it can take at most `cap` values, so each bucket is summarised
by a map from entry start to exit start. Composing those maps per camera
gives every bucket's entry state, after which each bucket labels its frames
independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.session import cut_lineage

BUCKET_SECONDS = 3600

SESSION_COLUMNS = ["camera_id", "session_id", "reason", "start_time", "end_time",
                   "duration", "events_processed"]


def session_id(camera: str, policy: str, start_col: str) -> F.Column:
    """Lowercase hex SHA-256 of `camera|policy|start-in-epoch-microseconds`."""
    return F.sha2(F.concat_ws("|", F.col(camera), F.lit(policy),
                              F.unix_micros(F.col(start_col)).cast("string")), 256)


def _timeline(frames: DataFrame, moving_col: str = "movement") -> DataFrame:
    """Project sampled frames onto the columns the sessionizers need."""
    return frames.select(
        F.col("camera_id"), F.col("event_time"), F.col("frame_id"),
        F.unix_seconds(F.col("event_time")).alias("sec"),
        F.coalesce(F.col(moving_col), F.lit(False)).alias("moving"),
    ).withColumn("bucket", F.floor(F.col("sec") / F.lit(BUCKET_SECONDS)))


# ---------------------------------------------------------------------------
# Islands: until-still and gap sessions, entirely in Spark SQL expressions.
# ---------------------------------------------------------------------------

def _island_labels(rows: DataFrame, gap: int) -> DataFrame:
    """Label every row with the event time of its session's first frame.

    A moving row starts a session unless the previous row of the camera is
    moving and less than `gap` seconds earlier. Each moving row also gets the
    reason its session closes after it: 'movement_stopped' when the next row
    is still and within the gap, 'inactivity' when the next row is `gap` or
    more seconds later or there is none, null when the session continues.
    """
    w = Window.partitionBy("camera_id", "bucket").orderBy("event_time", "frame_id")
    r = (rows
         .withColumn("prev_sec", F.lag("sec").over(w))
         .withColumn("prev_moving", F.lag("moving").over(w))
         .withColumn("next_sec", F.lead("sec").over(w))
         .withColumn("next_moving", F.lead("moving").over(w)))
    starts_inside = (F.col("moving") & F.col("prev_sec").isNotNull()
                     & ~(F.col("prev_moving") & (F.col("sec") - F.col("prev_sec") < gap)))
    r = (r.withColumn("start_inside", starts_inside)
         .withColumn("run_start", F.max(F.when(F.col("start_inside"), F.col("event_time")))
                     .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    # The rows feed both the per-bucket summary and the final labels.
    r = cut_lineage(r)

    order_key = F.struct("event_time", "frame_id")
    edge = F.struct("sec", "moving", "event_time")
    summary = (r.groupBy("camera_id", "bucket")
               .agg(F.min_by(edge, order_key).alias("first"),
                    F.max_by(edge, order_key).alias("last"),
                    F.max(F.when(F.col("start_inside"), F.col("event_time"))).alias("inner_start")))
    wc = Window.partitionBy("camera_id").orderBy("bucket")
    summary = (summary
               .withColumn("prev_last", F.lag("last").over(wc))
               .withColumn("next_first", F.lead("first").over(wc)))
    first_starts = (F.col("first.moving")
                    & ~(F.coalesce(F.col("prev_last.moving"), F.lit(False))
                        & (F.col("first.sec") - F.col("prev_last.sec") < gap)))
    summary = (summary
               .withColumn("first_starts", first_starts)
               .withColumn("bucket_start",
                           F.greatest(F.col("inner_start"),
                                      F.when(F.col("first_starts"), F.col("first.event_time"))))
               .withColumn("carry_start",
                           F.max("bucket_start").over(wc.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("first_start",
                           F.when(F.col("first_starts"), F.col("first.event_time")))
               .select("camera_id", "bucket", "prev_last", "next_first", "first_starts",
                       "first_start", "carry_start"))

    # Left join: no inferred filters below `r`, so the summary and the rows
    # read the same windowed exchange instead of computing it twice.
    j = r.join(summary, ["camera_id", "bucket"], "left")
    is_first = F.col("prev_sec").isNull()
    is_last = F.col("next_sec").isNull()
    prev_sec = F.when(is_first, F.col("prev_last.sec")).otherwise(F.col("prev_sec"))
    next_sec = F.when(is_last, F.col("next_first.sec")).otherwise(F.col("next_sec"))
    next_moving = F.when(is_last, F.col("next_first.moving")).otherwise(F.col("next_moving"))
    label = F.greatest(F.col("carry_start"), F.col("first_start"), F.col("run_start"))
    close = (F.when(next_sec.isNull(), F.lit("inactivity"))
             .when(next_sec - F.col("sec") >= gap, F.lit("inactivity"))
             .when(~next_moving, F.lit("movement_stopped")))
    return j.select("camera_id", "event_time", "frame_id", "sec", "moving",
                    prev_sec.alias("prev_sec"), label.alias("session_start"),
                    F.when(F.col("moving"), close).alias("close_reason"))


def sessionize_until_still(frames: DataFrame, gap: int = 30,
                           policy: str = "until_still") -> DataFrame:
    """Until-still sessions per camera from sampled frames with `movement`.

    Frames are taken per camera in (event_time, frame_id) order with
    sec = event_time floored to whole seconds. A session opens at a moving
    frame, closes as 'movement_stopped' at the next still frame, or as
    'inactivity' when a frame comes `gap` or more seconds after its latest
    movement or the input ends. Start and end keep their fractions.
    """
    labelled = _island_labels(_timeline(frames), gap).where(F.col("moving"))
    s = (labelled.groupBy("camera_id", "session_start")
         .agg(F.min("event_time").alias("start_time"),
              F.max("event_time").alias("end_time"),
              F.count(F.lit(1)).alias("events_processed"),
              F.max("close_reason").alias("reason")))
    return s.select(
        "camera_id", session_id("camera_id", policy, "start_time").alias("session_id"),
        "reason", "start_time", "end_time",
        ((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)).alias("duration"),
        "events_processed")


def gap_sessions(frames: DataFrame, gap: int = 60, policy: str = "gap") -> DataFrame:
    """Uncapped sessions: moving frames grouped until `gap` seconds pass without movement.

    Still and null-flag frames are ignored. Start and end are whole seconds.
    """
    moving = _timeline(frames).where(F.col("moving"))
    labelled = _island_labels(moving, gap)
    s = (labelled.groupBy("camera_id", "session_start")
         .agg(F.min("sec").alias("start_sec"), F.max("sec").alias("end_sec"),
              F.count(F.lit(1)).alias("events_processed")))
    s = (s.withColumn("start_time", F.timestamp_seconds("start_sec"))
         .withColumn("end_time", F.timestamp_seconds("end_sec")))
    return s.select(
        "camera_id", session_id("camera_id", policy, "start_time").alias("session_id"),
        "start_time", "end_time",
        (F.col("end_sec") - F.col("start_sec")).cast("double").alias("duration"),
        "events_processed")


# ---------------------------------------------------------------------------
# Capped sessions: per-bucket vectorised passes plus a per-camera composition.
# ---------------------------------------------------------------------------

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("bucket", T.LongType()),
    T.StructField("first_sec", T.LongType()),
    T.StructField("last_sec", T.LongType()),
    T.StructField("exit_inner", T.LongType()),
    T.StructField("exit_head", T.LongType()),
    T.StructField("map_lo", T.LongType()),
    T.StructField("map_to", T.ArrayType(T.LongType())),
])

_ENTRY_SCHEMA = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("bucket", T.LongType()),
    T.StructField("head0", T.BooleanType()),
    T.StructField("entry", T.LongType()),
])

_LABEL_SCHEMA = T.StructType([
    T.StructField("camera_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("frame_id", T.LongType()),
    T.StructField("sec", T.LongType()),
    T.StructField("session_sec", T.LongType()),
])

def _groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Yield tables of whole runs of equal `keys` from batches sorted by those keys.

    Each yielded table holds one or more complete runs; the trailing run of a
    batch, which may continue in the next batch, is carried over.
    """
    carry: pa.Table | None = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        t = pa.Table.from_batches([batch])
        if carry is not None:
            t = pa.concat_tables([carry, t])
        cols = [t.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(t.num_rows, dtype=bool)
        change[0] = True
        for c in cols:
            change[1:] |= c[1:] != c[:-1]
        starts = np.flatnonzero(change)
        last = int(starts[-1])
        if last > 0:
            yield t.slice(0, last)
        carry = t.slice(last)
    if carry is not None and carry.num_rows:
        yield carry


def _segments(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Group index per row and start offset of each group in a sorted table."""
    cam = t.column("camera_id").to_numpy(zero_copy_only=False)
    bucket = t.column("bucket").to_numpy()
    change = np.ones(t.num_rows, dtype=bool)
    change[1:] = (cam[1:] != cam[:-1]) | (bucket[1:] != bucket[:-1])
    gid = np.cumsum(change) - 1
    return gid, np.flatnonzero(change)


def _chain_tables(sec: np.ndarray, gid: np.ndarray, head: np.ndarray, cap: int):
    """Successor of each frame on a session chain, and the chain's last frame.

    Islands are cut at island heads and at group starts. nxt[i] is the first
    frame of the same island whose second is at least sec[i] + cap, or i
    itself when there is none; end[i] follows nxt to its fixed point by
    pointer doubling.
    """
    n = sec.size
    boundary = head.copy()
    boundary[np.flatnonzero(np.r_[True, gid[1:] != gid[:-1]])] = True
    island = np.cumsum(boundary) - 1
    first = np.flatnonzero(boundary)
    rel = sec - sec[first][island]
    # rel stays below one bucket, so this key increases across islands and
    # a search for rel + cap never reaches into the next island's range.
    big = np.int64(BUCKET_SECONDS + cap + 1)
    comp = island.astype(np.int64) * big + rel
    j = np.searchsorted(comp, comp + cap, side="left")
    ok = j < n
    ok[ok] = island[j[ok]] == island[ok]
    nxt = np.where(ok, j, np.arange(n))
    end = nxt.copy()
    while True:
        nn = end[end]
        if np.array_equal(nn, end):
            break
        end = nn
    return nxt, end


def _inner_heads(sec: np.ndarray, gid: np.ndarray, gap: int) -> np.ndarray:
    """Island heads inside each group: frames `gap` or more seconds after the previous one.

    A group's first frame is left false; whether it starts an island depends
    on the previous bucket and is decided when the buckets are composed.
    """
    head = np.zeros(sec.size, dtype=bool)
    head[1:] = (sec[1:] - sec[:-1] >= gap) & (gid[1:] == gid[:-1])
    return head


def _capped_summaries(gap: int, cap: int):
    """Per (camera, bucket): first and last second, and the exit state of the
    session chain for every possible entry state."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _groups(batches, ("camera_id", "bucket")):
            gid, gstarts = _segments(t)
            sec = t.column("sec").to_numpy().astype(np.int64)
            head = _inner_heads(sec, gid, gap)
            _, end = _chain_tables(sec, gid, head, cap)
            gends = np.r_[gstarts[1:], sec.size]
            cams = t.column("camera_id").to_pylist()
            buckets = t.column("bucket").to_numpy()
            out = {k: [] for k in ("camera_id", "bucket", "first_sec", "last_sec", "exit_inner",
                                   "exit_head", "map_lo", "map_to")}
            for a, b in zip(gstarts, gends):
                s = sec[a:b]
                h = np.flatnonzero(head[a:b])
                out["camera_id"].append(cams[a])
                out["bucket"].append(int(buckets[a]))
                out["first_sec"].append(int(s[0]))
                out["last_sec"].append(int(s[-1]))
                if h.size:
                    # Exit is fixed by the chain from the last inner island head.
                    out["exit_inner"].append(int(sec[end[a + h[-1]]]))
                    out["exit_head"].append(None)
                    out["map_lo"].append(None)
                    out["map_to"].append(None)
                    continue
                out["exit_inner"].append(None)
                out["exit_head"].append(int(sec[end[a]]))
                # An open session entering the bucket started in
                # [first - gap - cap + 1, first - 1]; map each start to the exit.
                lo = int(s[0]) - gap - cap + 1
                entries = np.arange(lo, int(s[0]), dtype=np.int64)
                j0 = np.searchsorted(s, entries + cap, side="left")
                exits = entries.copy()
                inside = j0 < (b - a)
                exits[inside] = sec[end[a + j0[inside]]]
                out["map_lo"].append(lo)
                out["map_to"].append(exits.tolist())
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("camera_id", pa.string()), ("bucket", pa.int64()), ("first_sec", pa.int64()),
                 ("last_sec", pa.int64()), ("exit_inner", pa.int64()), ("exit_head", pa.int64()),
                 ("map_lo", pa.int64()), ("map_to", pa.list_(pa.int64()))]))
    return run


def _compose_entries(gap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Walk each camera's bucket summaries in order and record every entry state."""
        for t in _groups(batches, ("camera_id",)):
            cols = {c: t.column(c).to_pylist() for c in t.column_names}
            state, prev_last, camera = None, None, None
            heads, entries = [], []
            for i in range(t.num_rows):
                if cols["camera_id"][i] != camera:
                    camera, state, prev_last = cols["camera_id"][i], None, None
                first = cols["first_sec"][i]
                head0 = prev_last is None or first - prev_last >= gap
                heads.append(head0)
                entries.append(None if head0 else state)
                if cols["exit_inner"][i] is not None:
                    state = cols["exit_inner"][i]
                elif head0:
                    state = cols["exit_head"][i]
                else:
                    state = cols["map_to"][i][state - cols["map_lo"][i]]
                prev_last = cols["last_sec"][i]
            yield pa.RecordBatch.from_pydict(
                {"camera_id": cols["camera_id"], "bucket": cols["bucket"], "head0": heads,
                 "entry": entries},
                schema=pa.schema([("camera_id", pa.string()), ("bucket", pa.int64()),
                                  ("head0", pa.bool_()), ("entry", pa.int64())]))
    return run


def _capped_labels(gap: int, cap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _groups(batches, ("camera_id", "bucket")):
            gid, gstarts = _segments(t)
            sec = t.column("sec").to_numpy().astype(np.int64)
            n = sec.size
            head0 = t.column("head0").to_numpy(zero_copy_only=False).astype(bool)
            entry = t.column("entry").to_numpy(zero_copy_only=False).astype("float64")
            head = _inner_heads(sec, gid, gap)
            head[gstarts] = head0[gstarts]
            nxt, _ = _chain_tables(sec, gid, head, cap)
            gends = np.r_[gstarts[1:], n]
            roots = list(np.flatnonzero(head))
            label_seed = np.full(n, -1, dtype=np.int64)
            for a, b in zip(gstarts, gends):
                if head[a]:
                    continue
                # Frames before the first new start continue the entry session.
                e = int(entry[a])
                s = sec[a:b]
                hs = np.flatnonzero(head[a:b])
                stop = a + (hs[0] if hs.size else b - a)
                j0 = a + int(np.searchsorted(s, e + cap, side="left"))
                label_seed[a] = e
                if j0 < stop:
                    roots.append(j0)
            is_start = np.zeros(n, dtype=bool)
            frontier = np.array(sorted(set(int(x) for x in roots)), dtype=np.int64)
            while frontier.size:
                is_start[frontier] = True
                step = nxt[frontier]
                frontier = step[step != frontier]
            idx = np.maximum.accumulate(np.where(is_start, np.arange(n), -1))
            group_first = gstarts[gid]
            own = idx >= group_first
            session = np.where(own, sec[np.maximum(idx, 0)], label_seed[group_first])
            out = {"camera_id": t.column("camera_id").combine_chunks(),
                   "event_time": t.column("event_time").combine_chunks(),
                   "frame_id": t.column("frame_id").combine_chunks(),
                   "sec": pa.array(sec, pa.int64()),
                   "session_sec": pa.array(session, pa.int64())}
            yield pa.RecordBatch.from_pydict(out)
    return run


def label_capped(frames: DataFrame, gap: int = 60, cap: int = 120,
                 moving_col: str = "movement") -> DataFrame:
    """Tag each sampled moving frame with the start second of its capped session.

    Returns camera_id, event_time, frame_id, sec and session_sec. Moving
    frames are shuffled once by (camera, bucket); both per-bucket passes read
    that same exchange, and only the small bucket summaries move by camera.
    """
    moving = (_timeline(frames, moving_col).where(F.col("moving"))
              .select("camera_id", "bucket", "sec", "event_time", "frame_id"))
    rows = moving.repartition("camera_id", "bucket")
    summaries = (rows.sortWithinPartitions("camera_id", "bucket", "sec")
                 .mapInArrow(_capped_summaries(gap, cap), _SUMMARY_SCHEMA))
    entries = (summaries.repartition("camera_id")
               .sortWithinPartitions("camera_id", "bucket")
               .mapInArrow(_compose_entries(gap), _ENTRY_SCHEMA))
    # A left join adds no inferred filters below the rows' exchange, so both
    # per-bucket passes read the same shuffle output (reused, not recomputed).
    with_entry = rows.join(entries, ["camera_id", "bucket"], "left")
    return (with_entry.sortWithinPartitions("camera_id", "bucket", "sec")
            .mapInArrow(_capped_labels(gap, cap), _LABEL_SCHEMA))


def sessionize_capped(frames: DataFrame, gap: int = 60, cap: int = 120,
                      policy: str = "capped", moving_col: str = "movement") -> DataFrame:
    """Capped sessions per camera from sampled frames.

    A moving frame extends the open session unless its second is at or past
    min(last + gap, start + cap), in which case that session closes first;
    still frames only advance time. The reason is 'max_duration' when
    start + cap <= last + gap, else 'inactivity'. Start and end are whole
    seconds.
    """
    labels = label_capped(frames, gap, cap, moving_col)
    s = (labels.groupBy("camera_id", "session_sec")
         .agg(F.max("sec").alias("last_sec"), F.count(F.lit(1)).alias("events_processed")))
    s = (s.withColumn("start_time", F.timestamp_seconds("session_sec"))
         .withColumn("end_time", F.timestamp_seconds("last_sec")))
    reason = F.when(F.col("session_sec") + cap <= F.col("last_sec") + gap,
                    F.lit("max_duration")).otherwise(F.lit("inactivity"))
    return s.select(
        "camera_id", session_id("camera_id", policy, "start_time").alias("session_id"),
        reason.alias("reason"), "start_time", "end_time",
        (F.col("last_sec") - F.col("session_sec")).cast("double").alias("duration"),
        "events_processed")


def label_session_frames(frames: DataFrame, gap: int = 60, cap: int = 120,
                         policy: str = "capped") -> DataFrame:
    """Every sampled moving frame with the id of the capped session that counts it."""
    labels = label_capped(frames, gap, cap)
    return labels.select(
        "camera_id", "event_time", "frame_id",
        F.sha2(F.concat_ws("|", F.col("camera_id"), F.lit(policy),
                           (F.col("session_sec") * F.lit(1000000)).cast("string")), 256)
        .alias("session_id"))


def until_still_labels(frames: DataFrame, gap: int = 30) -> DataFrame:
    """Every sampled frame with `moving` and the start time of its until-still session."""
    return _island_labels(_timeline(frames), gap)
