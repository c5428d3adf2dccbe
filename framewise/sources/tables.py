"""Readers for the stored tables of frames, clips, backgrounds and object detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framewise.session import new_output_dir

TABLES = ("frame_records", "camera_frames", "clips", "backgrounds", "street_frames", "object_detectors")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table, `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def frame_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the frame topic as a broker read returns them."""
    return read_table(spark, folder, "frame_records")


def camera_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames already decoded and flagged by edge devices."""
    return read_table(spark, folder, "camera_frames")


def clips(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded raw clips, one row per file."""
    return read_table(spark, folder, "clips")


def backgrounds(spark: SparkSession, folder: str) -> DataFrame:
    """Saved background image per camera."""
    return read_table(spark, folder, "backgrounds")


def street_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded frames of cameras that overlook a street."""
    return read_table(spark, folder, "street_frames")


def object_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Pretrained detectors, one per street camera and kind of object."""
    return read_table(spark, folder, "object_detectors")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a new folder of the shared checkpoint storage and read it from there.

    Later steps read these files, so a lost executor costs only its own tasks.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
