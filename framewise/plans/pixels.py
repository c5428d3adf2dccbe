"""Pixel queries over the frame topic and the saved backgrounds, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.operators import frames as FR
from framewise.operators import messages as M
from framewise.sources.tables import backgrounds, frame_records


def images(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages with their raw payload read as an image."""
    return FR.decode_frames(M.decode_frame_records(frame_records(spark, folder)))


def detections(spark: SparkSession, folder: str, with_regions: bool = False) -> DataFrame:
    """detect_motion rows of every decoded record, optionally with regions."""
    return FR.detect_motion(images(spark, folder), backgrounds(spark, folder),
                            with_regions=with_regions)


def decode_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded message's payload as height, width, channels and pixels, or an error."""
    return images(spark, folder).select("partition", "offset", *FR.IMAGE_COLUMNS, "error")


def preprocess_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Gray and blurred image of each decodable frame."""
    return FR.preprocess_frames(images(spark, folder))


def detect_motion(spark: SparkSession, folder: str) -> DataFrame:
    """Changed pixels and movement per decoded record against its background."""
    return detections(spark, folder).select("partition", "offset", "camera_id", "frame_id",
                                            "event_time", "changed_pixels", "movement", "error")


def attach_background(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded frame with its camera's background size and whether it fits."""
    j = FR.attach_background(images(spark, folder), backgrounds(spark, folder))
    return j.select("partition", "offset", "camera_id",
                    F.col("bg_height").alias("background_height"),
                    F.col("bg_width").alias("background_width"), "fits")


def background_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera, how many decoded frames can be compared with a background."""
    d = detections(spark, folder)
    per = (d.groupBy("camera_id")
           .agg(F.count(F.lit(1)).alias("frames"),
                F.count_if(F.col("error").isNull()).alias("usable"),
                F.count_if(F.col("error") == "bad_frame").alias("bad_frame"),
                F.count_if(F.col("error") == "no_background").alias("no_background"),
                F.count_if(F.col("error") == "background_size").alias("background_size")))
    has = backgrounds(spark, folder).select("camera_id", F.lit(True).alias("has_background"))
    return (per.join(has, "camera_id", "left")
            .withColumn("has_background", F.coalesce("has_background", F.lit(False))))


def changed_pixel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly changed-pixel profile per camera over all usable frames."""
    from framewise.operators.reports import utc_hour

    ok = (FR.detect_motion(images(spark, folder).withColumn("_h", F.col("height"))
                           .withColumn("_w", F.col("width")), backgrounds(spark, folder))
          .where(F.col("error").isNull()))
    return (ok.groupBy("camera_id", utc_hour(F.col("event_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("frames"),
                 F.count_if(F.col("movement")).alias("moving_frames"),
                 F.avg("changed_pixels").alias("mean_changed"),
                 F.max("changed_pixels").alias("max_changed"),
                 F.count_if(F.col("changed_pixels") == F.col("_h").cast("bigint") * F.col("_w"))
                 .alias("full_frame")))


def motion_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes and areas of the large separate moving regions of each frame."""
    r = FR.motion_regions(detections(spark, folder, with_regions=True))
    return r.select("partition", "offset", "camera_id", "event_time", "x", "y", "w", "h", "area")


def region_area_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per camera, how many large regions are found and how big they are."""
    r = FR.motion_regions(detections(spark, folder, with_regions=True))
    return (r.groupBy("camera_id")
            .agg(F.count_distinct("partition", "offset").alias("frames_with_regions"),
                 F.count(F.lit(1)).alias("regions"), F.avg("area").alias("mean_area"),
                 F.max("area").alias("max_area"),
                 F.avg(F.col("w").cast("double") * F.col("h")).alias("mean_box")))


def motion_heatmap(spark: SparkSession, folder: str, cells: int = 4) -> DataFrame:
    """Large regions counted per camera on a grid of cells by box centre."""
    r = FR.motion_regions(detections(spark, folder, with_regions=True))
    cx = F.col("x") + F.col("w") / 2
    cy = F.col("y") + F.col("h") / 2
    cell_x = F.least(F.floor(F.lit(cells) * cx / F.col("width")), F.lit(cells - 1)).cast("int")
    cell_y = F.least(F.floor(F.lit(cells) * cy / F.col("height")), F.lit(cells - 1)).cast("int")
    return (r.groupBy("camera_id", cell_x.alias("cell_x"), cell_y.alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("regions"), F.avg("area").alias("mean_area")))


def annotate_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames with green boxes drawn around their large moving regions."""
    return FR.annotate_frames(images(spark, folder), backgrounds(spark, folder))


def background_store(spark: SparkSession, folder: str) -> DataFrame:
    """Save the backgrounds as a table, reload them as gray images and flag unusable ones."""
    from framewise.session import new_output_dir
    from framewise.sources.background_store import load_backgrounds, save_backgrounds

    path = f"{new_output_dir(spark, 'background_store')}/backgrounds"
    save_backgrounds(backgrounds(spark, folder), path)
    return load_backgrounds(spark, path)
