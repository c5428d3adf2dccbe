"""The live board: restarts, repeated batches and announcements, over made-up records."""

from __future__ import annotations

import os

from framewise.operators import messages as M
from framewise.streaming import board as B
from framewise.streaming import jobs as J
from test_stream_runs import put, record


def rows(board) -> set[tuple]:
    return {(r.camera_id, r.records, r.rejected, r.last_time and r.last_time.second, r.moving, r.sessions) for r in board.collect()}


def test_board_goes_on_after_a_restart(spark, scratch):
    feed, out, said = f"{scratch}/feed", f"{scratch}/out", []
    put(spark, feed, 0, [record(i, i) for i in range(3)] + [record(3, 4, b"{")], J.RECORD_SCHEMA)
    got = B.run_live_board(spark, feed, out, gap=5, cap=7, announce=said.append)
    assert rows(got) == {("cam", 4, 1, 2, True, 0)} and said == []
    put(spark, feed, 1, [record(4, 30), (None, *record(5, 31)[1:])], J.RECORD_SCHEMA)
    put(spark, feed, 2, [record(6, 1000), record(7, 3)], J.RECORD_SCHEMA)
    got = B.run_live_board(spark, feed, out, gap=5, cap=7, announce=said.append)
    assert rows(got) == {("cam", 7, 1, 40, True, 2), ("video", 1, 0, 31, True, 1)}
    assert len(said) == 3 and sum(line.startswith("cam: End session") for line in said) == 2
    B.run_live_board(spark, feed, out, gap=5, cap=7, announce=said.append)
    assert len(said) == 3
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["bad_json"]


def test_a_repeated_batch_changes_nothing(spark, scratch):
    batches = [M.parse_records(spark.createDataFrame([record(i, i), record(10 + i, i, b"no")], J.RECORD_SCHEMA), with_payload=False)
               for i in range(3)]
    for i, batch in enumerate(batches):
        B.update_board(B.board_table(spark, scratch), batch, i)
    # A run that was killed in the middle of writing leaves a folder that isn't complete.
    os.makedirs(f"{scratch}/board/batch-3-dead")
    B.update_board(B.board_table(spark, scratch), batches[2], 2)
    assert [b for b, _ in B.board_table(spark, scratch).batches()] == [0, 1, 2]
    (row,) = B.board_table(spark, scratch).latest().collect()
    assert (row.records, row.rejected, row.latest.offset) == (6, 3, 2)


def test_old_boards_of_a_run_are_removed(spark, scratch, monkeypatch):
    monkeypatch.setattr(B, "KEPT", 2)
    table = B.board_table(spark, scratch)
    one = M.parse_records(spark.createDataFrame([record(0, 0)], J.RECORD_SCHEMA), with_payload=False)
    for i in range(4):
        B.update_board(table, one, i)
    assert [b for b, _ in table.batches()] == [2, 3]
    assert table.latest().first().records == 4
