"""Background pairing and clip frames against their reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest

from compare import assert_same_rows, rows_of, sql_rows
from framewise.operators import clips_sql as CQ
from framewise.operators import frames_sql as Q
from framewise.plans import clips, pixels

CASES = [
    ("attach_background", pixels.attach_background, Q.ATTACH_BACKGROUND_SQL),
    ("background_coverage", pixels.background_coverage, Q.BACKGROUND_COVERAGE_SQL),
    ("extract_clip_frames", clips.extract_clip_frames, CQ.EXTRACT_CLIP_FRAMES_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, table_set, name, fn, sql):
    folder = os.path.join(data_root, table_set)
    assert_same_rows(rows_of(fn(spark, folder)), sql_rows(folder, sql))
