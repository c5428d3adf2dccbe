"""Frames of motion sessions: their footage in one piece, and what to keep of an archive.

Sessions and frames meet over stretches of time: each session is listed under
every stretch it touches, each frame lies in one. A busy camera is thus spread
over all its stretches, and payloads are read only for frames that are wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.operators import frames as FR
from framewise.operators import messages as M

# Seconds of a stretch, about the longest session.
STRETCH = 128


def _stretch(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (STRETCH * 1_000_000))


def label_frames(frames: DataFrame, sessions: DataFrame) -> DataFrame:
    """`frames` with the session_id of the session they lie in, null for those in none.

    A session lasts from its start_time up to, but not including, one second
    after its end_time. Sessions of one camera must not overlap.
    """
    until = F.col("end_time") + F.expr("interval 1 second")
    spans = sessions.select(
        F.col("camera_id").alias("_camera"), "session_id", F.col("start_time").alias("_from"), until.alias("_until"),
        F.explode(F.sequence(_stretch(F.col("start_time")), _stretch(until))).alias("_span"))
    inside = ((F.col("camera_id") == F.col("_camera")) & (_stretch(F.col("event_time")) == F.col("_span"))
              & (F.col("event_time") >= F.col("_from")) & (F.col("event_time") < F.col("_until")))
    return frames.join(spans, inside, "left").select(*frames.columns, "session_id")


def session_footage(records: DataFrame, sessions: DataFrame) -> DataFrame:
    """All frames of each session, joined in order of time.

    Every frame in a session's span belongs to it, sampled or not, moving or
    still. A message that was sent twice counts once, and payloads that aren't
    a whole raw picture are left out. content holds the payloads with their
    headers, ordered by event_time, frame_id, partition and offset; Spark limits
    it to 2 GB a session. Sessions without a usable frame have empty content.

    Rows are arranged by camera and session, so a written table can be searched
    by both without reading all of it.
    """
    whole = FR.image_size(F.col("head"), F.col("payload_bytes")).isNotNull()
    frames = M.first_copies(records).where(whole).select("partition", "offset", "camera_id", "frame_id", "event_time")
    wanted = label_frames(frames, sessions).where(F.col("session_id").isNotNull())
    # A row without a frame stands for each session, so that none is missing.
    pieces = M.with_payloads(wanted, records).unionByName(sessions.select("camera_id", "session_id"),
                                                          allowMissingColumns=True)
    content = F.expr("listagg(payload) within group (order by event_time, frame_id, partition, offset)")
    joined = pieces.repartitionByRange("camera_id", "session_id").groupBy("camera_id", "session_id").agg(
        F.count("payload").alias("frames"), F.coalesce(content, F.lit(b"")).alias("content"))
    times = sessions.select("session_id", "start_time", "end_time")
    return joined.join(times, "session_id").select("session_id", "camera_id", "start_time", "end_time", "frames", "content")


def kept_frames(index: DataFrame, sampled: DataFrame, sessions: DataFrame) -> DataFrame:
    """Which frames to keep for long: all of every session, and one a minute of the quiet time.

    `index` has all decoded messages, `sampled` those that sessions are made
    from. Returns partition, offset and session_id (null for quiet frames).
    """
    moving = label_frames(index, sessions).where(F.col("session_id").isNotNull()) \
        .select("partition", "offset", "session_id")
    quiet = label_frames(sampled, sessions).where(F.col("session_id").isNull())
    minute = F.floor(F.unix_micros("event_time") / 60_000_000)
    first = quiet.groupBy("camera_id", minute.alias("minute")) \
        .agg(F.min(F.struct("event_time", "frame_id", "partition", "offset")).alias("first"))
    return moving.unionByName(first.select("first.partition", "first.offset"), allowMissingColumns=True)
