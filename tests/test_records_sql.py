"""Frame record decoding and the reports on it against their reference SQL in DuckDB."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pytest

from compare import assert_same_rows, norm, rows_of, sql_rows
from framewise.operators import messages as M
from framewise.operators import messages_sql as Q
from framewise.plans import consumers, pixels, records

CASES = [
    ("decode_frame_records", records.decode_frame_records, Q.DECODE_FRAME_RECORDS_SQL),
    ("quarantine_records", records.quarantine_records, Q.QUARANTINE_RECORDS_SQL),
    ("dedupe_frame_records", records.dedupe_frame_records, Q.DEDUPE_FRAME_RECORDS_SQL),
    ("duplicate_frame_records", records.duplicate_frame_records, Q.DUPLICATE_FRAME_RECORDS_SQL),
    ("message_field_census", records.message_field_census, Q.MESSAGE_FIELD_CENSUS_SQL),
    ("ingest_lag", records.ingest_lag, Q.INGEST_LAG_SQL),
    ("late_frame_records", records.late_frame_records, Q.LATE_FRAME_RECORDS_SQL),
    ("decode_frames", pixels.decode_frames, Q.DECODE_FRAMES_SQL),
    ("camera_catalog", records.camera_catalog, Q.CAMERA_CATALOG_SQL),
    ("flag_sessions_batch", consumers.flag_sessions_batch, Q.FLAG_SESSIONS_BATCH_SQL),
    ("describe_frames", records.describe_frames, Q.DESCRIBE_FRAMES_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, table_set, name, fn, sql):
    folder = os.path.join(data_root, table_set)
    assert_same_rows(rows_of(fn(spark, folder)), sql_rows(folder, sql))


def test_rejection_rules_agree_with_sql(spark):
    import duckdb

    # Made-up record values, one per rejection rule and a few that decode.
    values = [
        None, b"{\"timestamp\": 1", b"[1, 2]", b"\xff\xfe", b"\"text\"",
        json.dumps({"frame_id": 0, "frame_bytes": "AAAA"}).encode(),
        json.dumps({"timestamp": "1", "frame_id": 0, "frame_bytes": "AAAA"}).encode(),
        json.dumps({"timestamp": 1.5, "frame_id": 2.5, "frame_bytes": "AAAA"}).encode(),
        json.dumps({"timestamp": 1.5, "frame_id": 2, "frame_bytes": None}).encode(),
        json.dumps({"timestamp": 1.5, "frame_id": 2, "frame_bytes": 7}).encode(),
        json.dumps({"timestamp": 1.0, "frame_id": 0, "frame_bytes": "AA A"}).encode(),
        json.dumps({"timestamp": 1.0, "frame_id": 0, "frame_bytes": "AAA"}).encode(),
        json.dumps({"timestamp": 1.0, "frame_id": 0, "frame_bytes": "AAA\n"}).encode(),
        json.dumps({"timestamp": 1.0, "frame_id": 0, "frame_bytes": "A==="}).encode(),
        json.dumps({"timestamp": 1.0, "frame_id": 0, "frame_bytes": "AA=="}).encode(),
        json.dumps({"timestamp": 1704067200.123456789, "frame_id": 3, "frame_bytes": "",
                    "movement": 0, "frame_rate": 0}).encode(),
        json.dumps({"timestamp": -1.5, "frame_id": -4, "frame_bytes": "AAEAAQADZGRk",
                    "movement": "yes", "extra": [1]}).encode(),
    ]
    keys = [None if i % 3 == 0 else f"cam-{i % 2}".encode() for i in range(len(values))]
    table = pa.table({
        "key": pa.array(keys, pa.binary()), "value": pa.array(values, pa.binary()),
        "topic": pa.array(["camera-frames"] * len(values)),
        "partition": pa.array([0] * len(values), pa.int32()),
        "offset": pa.array(range(len(values)), pa.int64()),
        "timestamp": pa.array([1_704_067_200_000_000 + i for i in range(len(values))],
                              pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(values), pa.int32()),
    })
    df = spark.createDataFrame(table.to_pandas(), "key binary, value binary, topic string, "
                               "partition int, offset bigint, timestamp timestamp, timestampType int")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("frame_records", table)
    for fn, sql in [(M.quarantine_records, Q.QUARANTINE_RECORDS_SQL),
                    (M.decode_frame_records, Q.DECODE_FRAME_RECORDS_SQL),
                    (M.message_field_census, Q.MESSAGE_FIELD_CENSUS_SQL),
                    (M.describe_frames, Q.DESCRIBE_FRAMES_SQL)]:
        exp = sorted(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
        got = sorted(tuple(norm(x) for x in r) for r in fn(df).collect())
        assert got == exp


def test_plain_double_text_matches_numpy():
    import duckdb
    import numpy as np

    values = [5.0, 0.1, 1772566042.251916, 1e16, 1e-7, 123456789012345678.0, -2.5e-12,
              -3e21, 0.0, -0.0, 1e22, 12.5, 1.5e300, 5e-324]
    con = duckdb.connect()
    for v in values:
        got = con.execute(f"SELECT {Q.plain_double_sql('x')} FROM (SELECT ?::DOUBLE AS x)",
                          [v]).fetchone()[0]
        assert got == np.format_float_positional(v, unique=True, trim="0")
