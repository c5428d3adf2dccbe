"""What becomes of the frames of a topic: session footage, a thinned archive, fresh backgrounds, fitted thresholds.

Each job is a function of (spark, folder), writes its result as a table below a
new folder of the session's checkpoint root and returns that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.operators import backgrounds as B
from framewise.operators import footage as O
from framewise.operators import frames as FR
from framewise.operators import messages as M
from framewise.operators import sessions as S
from framewise.operators.thresholds import best_thresholds, largest_difference
from framewise.plans.consumers import flag_sessions, sample_records, sampled_images
from framewise.session import new_output_dir
from framewise.sources.background_store import save_backgrounds
from framewise.sources.tables import backgrounds, frame_records, saved


def session_footage(spark: SparkSession, folder: str) -> DataFrame:
    """The footage of every capped motion session in one piece, for someone to look at."""
    records = frame_records(spark, folder)
    return saved(O.session_footage(records, saved(flag_sessions(records)[0], "sessions")), "footage")


def thin_frame_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The frames worth keeping for long: whole sessions, and one frame a minute of the quiet time."""
    records = frame_records(spark, folder)
    good, _ = M.split_records(records)
    sampled = sample_records(good, ["movement"])
    sessions = saved(S.sessionize_capped(sampled, policy="capped"), "sessions")
    kept = good.join(O.kept_frames(good, sampled, sessions), ["partition", "offset"])
    return saved(M.with_payloads(kept, records).select(*M.DECODED_COLUMNS, "session_id"), "archive")


def refresh_backgrounds(spark: SparkSession, folder: str) -> DataFrame:
    """A new background per camera, the median of its sampled frames, saved for motion detection."""
    records = frame_records(spark, folder)
    good, _ = M.split_records(records)
    size = FR.image_size(F.col("head"), F.col("payload_bytes"))
    sampled = sample_records(good, ["head", "payload_bytes"]).withColumn("size", size).where("size is not null") \
        .select("partition", "offset", "camera_id", "event_time", "size.height", "size.width")
    images = M.with_payloads(B.usual_size(sampled), records)
    pixels = F.substring(F.col("payload"), F.lit(7), F.octet_length("payload"))
    gray = images.select("camera_id", "event_time", "height", "width",
                         FR.gray_blur(pixels, F.col("height"), F.col("width")).alias("gray"))
    made = saved(B.median_backgrounds(saved(gray, "gray-frames")), "medians")
    path = f"{new_output_dir(spark, 'refresh_backgrounds')}/backgrounds"
    save_backgrounds(made, path)
    return made.select("camera_id", "frames", "background.*")


def calibrate_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera the pixel threshold at which detection agrees most often with the producers' flags."""
    records = frame_records(spark, folder)
    good, _ = M.split_records(records)
    flagged = sampled_images(records, good).where("movement is not null")
    frames = FR.attach_background(flagged, backgrounds(spark, folder)).where("fits")
    gray = FR.gray_blur(F.col("data"), F.col("height"), F.col("width"))
    changes = frames.select("camera_id", "movement", largest_difference(gray, F.col("bg_data")).alias("largest"))
    return saved(best_thresholds(saved(changes, "changes")), "thresholds")
