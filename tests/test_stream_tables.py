"""Jobs that carry something from one micro-batch to the next, and jobs that run again with a new checkpoint."""

from __future__ import annotations

import json

import pytest

from clickdata import at
from eddy.operators import cdc as cdc_ops
from eddy.operators.events import clicks
from eddy.operators.running import previous_max
from eddy.sinks.batches import FolderTable, read_appended
from eddy.streaming import accumulate, cdc, late, reports
from eddy.tables import CHANGE_LOG_SCHEMA, PAGE_VIEWS_SCHEMA, read_stream


def _arrive(spark, rows, folder, table="page_views", schema=PAGE_VIEWS_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return read_stream(spark, folder, table)


def _visits(first, *clicks_):
    return [(first + i, user, url, at(s) if s is not None else "soon", None) for i, (user, url, s) in enumerate(clicks_)]


def _rows(spark, folder, *columns):
    found = read_appended(spark, FolderTable(folder))
    return sorted(map(tuple, (found.select(*columns) if columns else found).collect()), key=str)


def test_late_clicks_do_not_depend_on_batches(spark, scratch):
    rows = _visits(0, ("a", "./1", 5), ("b", "./2", 27), ("a", None, 9), (None, "./4", 11), ("a", "./5", 12), ("a", "./6", None), ("c", "./7", 40),
                   ("a", "./8", 19), ("a", "./9", 33))
    for name, cuts in (("one", [9]), ("many", [2, 3, 5, 7, 9])):
        first = 0
        for cut in cuts:
            stream = _arrive(spark, rows[first:cut], f"{scratch}/{name}-in")
            late.run_late_clicks(stream, f"{scratch}/{name}", f"{scratch}/{name}-ck")
            first = cut
        # After 27 s, less 5 s, windows up to 20 s have ended; after 40 s those up to 30 s.
        assert _rows(spark, f"{scratch}/{name}/late", "seq", "late_seconds") == [(2, 12), (3, 2), (4, 2), (7, 15)]
        assert _rows(spark, f"{scratch}/{name}/on_time", "seq") == [(0,), (1,), (6,), (8,)]
        assert _rows(spark, f"{scratch}/{name}/unreadable", "seq", "access_time") == [(5, "soon")]


def test_late_clicks_are_parsed_before_they_are_compared(spark, scratch, monkeypatch):
    def cached():
        return {i.id() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo() if i.numCachedPartitions() == i.numPartitions()}

    def compared(*args):
        added.append(len(cached() - before))
        return previous_max(*args)

    before, added = cached(), []
    monkeypatch.setattr(late, "previous_max", compared)
    late.run_late_clicks(_arrive(spark, _visits(0, ("a", "./1", 5), ("b", "./2", None)), f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck")
    assert added == [1]


def test_sql_report_follows_the_stream(spark, scratch):
    query = "SELECT url, count(*) AS clicks, count(user_name) AS named FROM seen GROUP BY url"
    often = f"{query} HAVING count(*) = 2"
    answers = []
    for rows in (_visits(0, ("a", "./1", 0), (None, None, 1)), _visits(2, ("b", "./1", 2), ("c", None, 3), ("c", "./2", 3)), _visits(5, ("c", None, 3))):
        for name, sql, keys in (("keyed", query, ["url"]), ("whole", often, None)):
            stream = _arrive(spark, rows, f"{scratch}/{name}-in")
            reports.run_sql_report(stream, "seen", sql, f"{scratch}/{name}", f"{scratch}/{name}-ck", keys)
            answers.append(sorted(map(tuple, reports.read_sql_report(spark, f"{scratch}/{name}", f"{scratch}/{name}-ck").collect()), key=str))
    assert answers[0] == [("./1", 1, 1), (None, 1, 0)] and answers[1] == []
    assert answers[2] == [("./1", 2, 2), ("./2", 1, 1), (None, 2, 1)] and answers[3] == [("./1", 2, 2), (None, 2, 1)]
    assert answers[4] == [("./1", 2, 2), ("./2", 1, 1), (None, 3, 2)] and answers[5] == [("./1", 2, 2)]


def _change(seq, table, op="u", before=None, ts=None, **image):
    image = json.dumps(image)
    return seq, f"cdc.campus.{table}", op, image if op == "d" else before, None if op == "d" else image, seq if ts is None else ts


def test_feed_goes_on_where_the_snapshot_ends(spark, scratch, monkeypatch):
    keys = {"student_info": "student_id", "class_info": "class_id"}
    rows = [_change(1, "student_info", "r", student_id=1, class_id=1), _change(2, "student_info", student_id=1, class_id=2), _change(3, "class_info", class_id=1),
            _change(4, "class_info", "d", class_id=1), _change(5, "student_info", ts=1, student_id=1, class_id=9), _change(6, "student_info", student_id=2),
            _change(7, "class_info", other=1), _change(8, "student_info", "d", student_id=1), _change(9, "student_info", student_id=3), _change(10, "teacher_info")]
    log = cdc_ops.keyed_changes(spark.createDataFrame(rows, CHANGE_LOG_SCHEMA), keys, "campus")
    cdc.write_snapshot(cdc_ops.snapshot_at(log, 6).repartition(2), 6, f"{scratch}/snapshot")
    real, calls = cdc.run_appends, []

    def stopped(rows, target, checkpoint):
        calls.append(checkpoint)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        real(rows, target, checkpoint)

    monkeypatch.setattr(cdc, "run_appends", stopped)
    for part in (rows[:8], rows[8:], []):
        stream = cdc_ops.keyed_changes(_arrive(spark, part, f"{scratch}/log", "change_log", CHANGE_LOG_SCHEMA), keys, "campus")
        if len(calls) == 0:
            with pytest.raises(RuntimeError):
                cdc.run_handover(f"{scratch}/snapshot", stream, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
        else:
            cdc.run_handover(f"{scratch}/snapshot", stream, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    assert _rows(spark, f"{scratch}/out", "position", "table_name", "row_id", "op", "ts_ms") == sorted([
        (6, "student_info", 1, "r", 2), (6, "student_info", 2, "r", 6), (8, "student_info", 1, "d", 8), (9, "student_info", 3, "u", 9)], key=str)


CLOSING = [[("~", "./~", 86_400 * (i + 1))] for i in (0, 1)]
