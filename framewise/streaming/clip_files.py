"""Clip files as they arrive: each is checked, published once and entered in a ledger."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.operators import clips as C
from framewise.operators import messages as M
from framewise.plans.clips import clip_messages
from framewise.sources.background_store import BACKGROUND_TYPE
from framewise.streaming import jobs as J
from framewise.streaming.batches import BatchTable

DETAILS = "camera_id string, clip_start timestamp, frame_rate double, height int, width int, nChannels int"
CLIP = f"path string, modificationTime timestamp, length long, content binary, {DETAILS}"
LEDGER = "path string, camera_id string, status string, frames long, copy_of string, digest string, length long"
RECORD = "path string, frame_id long, key binary, value binary"


def raw_clip_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw clip files below `folder` as a stream, with details from the names of their folders.

    A clip lies in `camera_id=…/clip_start=…/frame_rate=…/height=…/width=…/nChannels=…/`,
    with characters like `/` and `:` escaped as in Spark's own partition names.
    """
    return spark.readStream.format("binaryFile").schema(CLIP).option("maxFilesPerTrigger", files_per_trigger).load(folder)


class ClipIntake:
    """The tables below `out` that a clip stream fills: ledger, records, oversize records and backgrounds."""

    def __init__(self, spark: SparkSession, out: str, max_bytes: int = M.MAX_RECORD_BYTES):
        self.max_bytes = max_bytes
        self.ledger = BatchTable(spark, f"{out}/ledger", LEDGER)
        self.records = BatchTable(spark, f"{out}/records", RECORD)
        self.oversize = BatchTable(spark, f"{out}/oversize", RECORD)
        self.backgrounds = BatchTable(spark, f"{out}/backgrounds",
                                      f"camera_id string, captured_at timestamp, path string, background {BACKGROUND_TYPE}", keep=10)

    def judged(self, clips: DataFrame) -> DataFrame:
        """Ledger rows of new clips.

        A clip is `empty` without a whole frame, has a `bad_frame_rate`, is a
        `copy` of a clip of the same camera that was published before, or is
        `published`. Within a batch the earlier modification time comes first,
        then the smaller path.
        """
        same = ["camera_id", "digest", "length"]
        n = F.coalesce(C.whole_frames(), F.lit(0))
        rate = F.coalesce((F.col("frame_rate") > 0) & (F.col("frame_rate") < math.inf), F.lit(False))
        failed = F.when(n < 1, "empty").when(~rate, "bad_frame_rate")
        rows = clips.withColumn("length", F.octet_length("content").cast("long")).select(
            "path", "modificationTime", n.alias("n"), failed.alias("failed"), "camera_id", F.sha2("content", 256).alias("digest"), "length")
        first = rows.where("failed is null").groupBy(*same).agg(F.min(F.struct("modificationTime", "path")).alias("first"))
        before = self.ledger.read().where("status = 'published'").select(*same, F.col("path").alias("before"))
        origin = F.when(F.col("failed").isNull(), F.coalesce("before", "first.path"))
        copy_of = F.when(origin != F.col("path"), origin)
        status = F.coalesce("failed", F.when(copy_of.isNotNull(), "copy"), F.lit("published"))
        return rows.join(first, same, "left").join(before, same, "left").select(
            "path", "camera_id", status.alias("status"), F.when(status == "published", F.col("n")).otherwise(0).alias("frames"),
            copy_of.alias("copy_of"), "digest", "length")

    def __call__(self, clips: DataFrame, batch: int) -> None:
        """Take in one micro-batch. The ledger comes last, so a batch that it has is done."""
        if self.ledger.has(batch):
            return
        rows = self.judged(clips).persist()
        published = clips.join(rows.where("status = 'published'").select("path"), "path", "left_semi")
        messages = clip_messages(published).persist()
        fits = F.octet_length("value") <= self.max_bytes
        self.records.write(messages.where(fits), batch)
        self.oversize.write(messages.where(~fits), batch)
        saved = self.backgrounds.latest(before=batch).unionByName(C.captured_backgrounds(clips))
        earliest = saved.groupBy("camera_id").agg(F.min_by(F.struct("captured_at", "path", "background"),
                                                           F.struct("captured_at", "path")).alias("b"))
        self.backgrounds.write(earliest.select("camera_id", "b.*"), batch)
        self.ledger.write(rows, batch)
        messages.unpersist()
        rows.unpersist()


def run_clip_intake(clips: DataFrame, out: str, seconds: float | None = None, max_bytes: int = M.MAX_RECORD_BYTES) -> DataFrame:
    """Take in a stream of clips and return the ledger: path, camera_id, status, frames, copy_of.

    Frames become half-size records in `out/records`, or in `out/oversize` beyond
    `max_bytes`. `out/backgrounds` keeps the first frame of each camera's earliest
    clip. Without `seconds` the run ends once every clip there is has been taken
    in. Running again with the same `out` goes on where the last run ended, and
    publishes nothing twice.
    """
    intake = ClipIntake(clips.sparkSession, out, max_bytes)
    stream = clips.writeStream.foreachBatch(intake).option("checkpointLocation", f"{out}/_checkpoints/clips")
    stream = stream.trigger(availableNow=True) if seconds is None else stream.trigger(processingTime="1 second")
    J.follow([(stream.start(), None)], seconds)
    return intake.ledger.read().drop("digest", "length")
