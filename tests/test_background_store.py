"""The background table round trip: saved, reloaded byte for byte, unusable images flagged."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from compare import rows_of, sql_rows
from framewise.plans.pixels import background_store
from framewise.sources.background_store_sql import BACKGROUND_STORE_SQL
from framewise.sources.tables import backgrounds

_SCHEMA = T.StructType([
    T.StructField("camera_id", T.StringType(), False),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("background", T.StructType([
        T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()), T.StructField("data", T.BinaryType())])),
])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_round_trip_matches_stored_table(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = background_store(spark, folder)
    assert got.columns == ["camera_id", "captured_at", "height", "width", "nChannels",
                           "data", "valid"]
    assert rows_of(got) == sql_rows(folder, BACKGROUND_STORE_SQL)
    assert got.count() == backgrounds(spark, folder).count()
