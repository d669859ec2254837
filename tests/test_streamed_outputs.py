"""Streamed joins, window contents, topics and rolling files: small inputs in several runs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from clickdata import at
from eddy.sinks.batches import FolderTable, read_appended
from eddy.sinks.files import read_rolling_lines
from eddy.streaming import export, joins
from eddy.tables import CHANGE_LOG_SCHEMA, PAGE_VIEWS_SCHEMA, read_stream

HOUR = 3_600_000
STUDENTS = ("student_info", {"student_id": "bigint", "class_id": "bigint"})
CLASSES = ("class_info", {"class_id": "bigint", "school_id": "bigint"})


def _arrive(spark, rows, schema, folder, table):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return read_stream(spark, folder, table)


def _change(seq, spec, ts_ms, op="u", **image):
    return seq, f"cdc.campus.{spec[0]}", op, None, json.dumps(image), 1_700_000_000_000 + ts_ms


def test_full_join_reports_matches_at_once_and_the_rest_when_time_has_passed(spark, scratch):
    parts = [[_change(1, STUDENTS, 0, student_id=1, class_id=7), _change(2, CLASSES, HOUR, class_id=7, school_id=1),
              _change(3, STUDENTS, 1, student_id=2), _change(4, CLASSES, 2, school_id=5), _change(5, CLASSES, 3, class_id=8, school_id=2)],
             [_change(6, STUDENTS, HOUR + 1, student_id=3, class_id=7), _change(7, STUDENTS, HOUR + 4, student_id=4, class_id=8),
              _change(8, STUDENTS, HOUR + 4, "d", student_id=4, class_id=7), _change(9, CLASSES, 2 * HOUR + 1, class_id=7, school_id=3)],
             *([_change(100 + i, s, (9 + i) * HOUR, class_id=90 + 2 * i + j) for j, s in enumerate((STUDENTS, CLASSES))] for i in (0, 1))]
    seen = []
    for rows in parts:
        stream = _arrive(spark, rows, CHANGE_LOG_SCHEMA, f"{scratch}/in", "change_log")
        joins.run_version_full_join(stream, STUDENTS, CLASSES, "class_id", "campus", f"{scratch}/out", f"{scratch}/ck", parts=3)
        got = read_appended(spark, FolderTable(f"{scratch}/out")).where("coalesce(left_seq, right_seq) < 100")
        seen.append(sorted(map(tuple, got.select("left_seq", "right_seq", "student_id", "class_id", "school_id").collect()), key=str))
    assert seen[0] == [(1, 2, 1, 7, 1)]
    matches = [(1, 2, 1, 7, 1), (6, 2, 3, 7, 1), (6, 9, 3, 7, 3)]
    alone = [(3, None, 2, None, None), (7, None, 4, 8, None), (None, 4, None, None, 5), (None, 5, None, 8, 2)]
    assert seen[-1] == sorted(matches + alone, key=str)


def _clicks(first, seconds):
    return [(first + i, user, f"./{i}", at(s), None) for i, (user, s) in enumerate(seconds)]


def test_files_are_finished_by_age_idle_time_and_size(spark, scratch):
    out, ck, now = f"{scratch}/out", f"{scratch}/ck", [0.0]

    def run(minute, *lines):
        now[0] = minute * 60.0
        spark.createDataFrame([(i, b, text, None, None) for i, (b, text) in enumerate(lines)], PAGE_VIEWS_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/in")
        stream = read_stream(spark, f"{scratch}/in", "page_views").select(F.col("user_name").alias("bucket"), F.col("url").alias("line"))
        export.run_rolling_lines(stream, out, ck, max_bytes=50, clock=lambda: now[0])
        return lines_now()

    def lines_now():
        try:
            return sorted((r["bucket"], r["line"]) for r in read_rolling_lines(spark, out).collect())
        except Exception as missing:
            assert "UNABLE_TO_INFER_SCHEMA" in str(missing) or "PATH" in str(missing)
            return []

    assert run(0, ("h1", "one"), ("h2", "é\nx")) == []
    assert run(4, ("h1", "two")) == []
    idle = [("h2", "x"), ("h2", "é")]
    assert run(8, ("h1", "three"), ("h3", "late")) == idle
    assert run(12, ("h1", "four"), ("h3", "later")) == idle
    aged = sorted(idle + [("h1", t) for t in ("one", "two", "three", "four", "five")])
    assert run(16, ("h1", "five"), ("h3", "last")) == aged
    big = [("h4", "y" * 20)] * 5
    assert run(17, *big) == sorted(aged + big)
    assert read_rolling_lines(spark, out).where("bucket = 'h4'").select("file").distinct().count() == 3
    for _ in range(2):
        export.finish_lines(spark, out, ck)
        assert lines_now() == sorted(aged + big + [("h3", t) for t in ("late", "later", "last")])
    assert run(18, ("h3", "last")) == lines_now()
    export.finish_lines(spark, out, ck)
    assert lines_now() == sorted(aged + big + [("h3", t) for t in ("late", "later", "last", "last")])


def test_files_are_finished_without_sorting_their_lines(spark, scratch, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    rows = [(i, f"h{i % 3}", "line", None, None) for i in range(9)]
    spark.createDataFrame(rows, PAGE_VIEWS_SCHEMA).write.parquet(f"{scratch}/in")
    stream = read_stream(spark, f"{scratch}/in", "page_views").select(F.col("user_name").alias("bucket"), F.col("url").alias("line"))
    export.run_rolling_lines(stream, f"{scratch}/out", f"{scratch}/ck")
    writer = type(spark.range(1).write)
    real = writer.text

    def noted(self, *args, **options):
        seen.append(int(spark.conf.get(setting)))
        real(self, *args, **options)

    before = spark.conf.get(setting)
    monkeypatch.setattr(writer, "text", noted)
    export.finish_lines(spark, f"{scratch}/out", f"{scratch}/ck")
    assert len(seen) == 1 and seen[0] >= 3 and spark.conf.get(setting) == before
    assert read_rolling_lines(spark, f"{scratch}/out").count() == 9
