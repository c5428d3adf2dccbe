"""Jobs on the frames of street cameras: find objects, count the traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framewise.operators import objects as O
from framewise.sources.tables import object_detectors, saved, street_frames


def detect_objects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per car, bus or person in a street frame: its box and the detector's score."""
    found = O.detect_objects(street_frames(spark, folder), object_detectors(spark, folder))
    return found.selectExpr("frame_key", "camera_id", "event_time", "inline(boxes)")


def street_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cars, buses and people that pass each street camera per hour, and for how long they were in sight."""
    found = O.detect_objects(street_frames(spark, folder), object_detectors(spark, folder))
    return O.count_objects(saved(found, "detected"))
