"""The two consumers as batch jobs over stored frame records.

flag_sessions_batch: records -> decode -> sample one frame per camera and
second -> capped sessions from the producers' movement flags.

pixel_sessions_batch: records -> decode -> sample -> read pixels -> compare
with the camera's saved background -> until-still sessions from pixels.

Each job writes its outputs (sessions, quarantined records, detections) as
tables under a new folder of the session's checkpoint root and returns the
tables it wrote, so downstream reads do not recompute the pixel work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.operators import frames as FR
from framewise.operators import messages as M
from framewise.operators import sessions as S
from framewise.operators.sampling import record_order, sample_latest
from framewise.session import new_output_dir
from framewise.sources.tables import backgrounds, frame_records

SAMPLE_COLUMNS = ["camera_id", "event_time", "frame_id", "partition", "offset"]
DETECTION_COLUMNS = ["partition", "offset", "camera_id", "frame_id", "event_time", "flag",
                     "changed_pixels", "movement", "error"]


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def sample_records(decoded: DataFrame, extra: list[str]) -> DataFrame:
    """Latest decoded record per camera and second: greatest (event_time, frame_id),
    then (partition, offset). Only the listed columns travel through the shuffle."""
    cols = SAMPLE_COLUMNS + [c for c in extra if c not in SAMPLE_COLUMNS]
    s = sample_latest(decoded.select(*cols), record_order(decoded))
    return s.drop("window_start")


def flag_sessions(records: DataFrame, gap: int = 60, cap: int = 120) -> tuple[DataFrame, DataFrame]:
    """(sessions, quarantine) of the flag consumer, not yet written."""
    good, bad = M.split_records(records)
    sampled = sample_records(good, ["movement"])
    return S.sessionize_capped(sampled, gap, cap, policy="capped"), bad


def flag_sessions_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Capped motion sessions per camera from the producers' movement flags.

    Writes the quarantine and sessions tables and returns the sessions table.
    """
    sessions, bad = flag_sessions(frame_records(spark, folder))
    out = new_output_dir(spark, "flag_sessions_batch")
    _write(bad, f"{out}/quarantine")
    return _write(sessions, f"{out}/sessions")


def sampled_images(records: DataFrame, good: DataFrame) -> DataFrame:
    """The sampled frames among decoded messages `good`, read as images.

    Frames are chosen by their narrow columns first; only the chosen ones'
    payloads are then decoded.
    """
    return FR.decode_frames(M.with_payloads(sample_records(good, ["movement"]), records))


def pixel_detections_table(spark: SparkSession, folder: str, out: str,
                           with_regions: bool = False) -> DataFrame:
    """Write the sampled detections (and quarantine) of the pixel consumer, return detections."""
    records = frame_records(spark, folder)
    good, bad = M.split_records(records)
    _write(bad, f"{out}/quarantine")
    det = FR.detect_motion(sampled_images(records, good), backgrounds(spark, folder), with_regions=with_regions)
    cols = DETECTION_COLUMNS + (["regions", "height", "width"] if with_regions else [])
    return _write(det.select(*cols), f"{out}/detections")


def pixel_sessions_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Until-still motion sessions per camera with movement detected from pixels.

    Sampled frames with an error (bad payload, missing or misfitting
    background) are skipped entirely.
    """
    out = new_output_dir(spark, "pixel_sessions_batch")
    det = pixel_detections_table(spark, folder, out)
    usable = det.where(F.col("error").isNull())
    return _write(S.sessionize_until_still(usable, 30, policy="until_still"), f"{out}/sessions")


def capped_pixel_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Capped sessions (60 s gap, 120 s cap) from pixel movement of sampled frames."""
    out = new_output_dir(spark, "capped_pixel_sessions")
    det = pixel_detections_table(spark, folder, out)
    usable = det.where(F.col("error").isNull())
    return _write(S.sessionize_capped(usable, 60, 120, policy="capped_pixels"), f"{out}/sessions")


def flag_vs_pixel_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera, how the producers' flags agree with pixel detection on sampled frames."""
    out = new_output_dir(spark, "flag_vs_pixel_agreement")
    det = pixel_detections_table(spark, folder, out)
    both = det.where(F.col("error").isNull() & F.col("flag").isNotNull())
    f, p = F.col("flag"), F.col("movement")
    return (both.groupBy("camera_id")
            .agg(F.count_if(f & p).alias("both_moving"), F.count_if(f & ~p).alias("flag_only"),
                 F.count_if(~f & p).alias("pixels_only"), F.count_if(~f & ~p).alias("both_still")))


def session_region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per until-still pixel session: regions of its moving frames and the largest area."""
    out = new_output_dir(spark, "session_region_summary")
    det = pixel_detections_table(spark, folder, out, with_regions=True)
    usable = det.where(F.col("error").isNull())
    sessions = S.sessionize_until_still(usable, 30, policy="until_still")
    labels = S.until_still_labels(usable, 30).where(F.col("moving"))
    frames = (labels.join(usable.select("camera_id", "event_time", "frame_id", "regions"),
                          ["camera_id", "event_time", "frame_id"])
              .select("camera_id", "session_start", F.size("regions").alias("n"),
                      F.array_max(F.transform("regions", lambda r: r["area"])).alias("a")))
    per = (frames.groupBy("camera_id", "session_start")
           .agg(F.sum("n").cast("bigint").alias("regions"),
                F.count_if(F.col("n") > 0).alias("frames_with_regions"),
                F.max("a").alias("max_area")))
    return (sessions.join(per.withColumnRenamed("session_start", "start_time"),
                          ["camera_id", "start_time"], "left")
            .select("camera_id", "session_id",
                    F.coalesce("regions", F.lit(0)).cast("bigint").alias("regions"),
                    F.coalesce("frames_with_regions", F.lit(0)).cast("bigint")
                    .alias("frames_with_regions"), "max_area"))
