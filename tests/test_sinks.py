"""Writers and readers: retry-safe batch appends, rolling text export, plain-text
folder scans and catalog-table appends."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eddy.functions.render import render_event
from eddy.sinks.batches import FolderTable, append_batch, read_appended
from eddy.sinks.files import hour_bucket, match_back, read_rolling_lines, write_rolling_lines
from eddy.sources.files import text_scan


def test_retried_batch_replaces_its_rows(spark, scratch):
    t = FolderTable(f"{scratch}/t")
    df = spark.createDataFrame([("a", "./x"), ("a", "./x")], "user_name string, url string")
    append_batch(df, t, 0)
    append_batch(df, t, 1)
    append_batch(df, t, 1)
    assert read_appended(spark, t).count() == 4


def test_rolling_export_round_trip(spark, scratch):
    rows = [(i, "u" if i % 3 else None, "./é" if i % 2 else "./home", "2024-01-01 00:00:00",
             f"2024-01-01 {i % 3:02d}:59:59") for i in range(25)]
    df = spark.createDataFrame(rows, "seq bigint, user_name string, url string, access_time string, arr string") \
        .withColumn("arrival_ts", F.to_timestamp("arr"))
    lines = df.select("seq", hour_bucket("arrival_ts").alias("bucket"), render_event().alias("line"))
    write_rolling_lines(lines, f"{scratch}/out", max_records=4)
    assert sorted(d for d in os.listdir(f"{scratch}/out") if d.startswith("bucket=")) == [
        "bucket=2024-01-01--00", "bucket=2024-01-01--01", "bucket=2024-01-01--02"]
    back = read_rolling_lines(spark, f"{scratch}/out")
    assert back.select("file").distinct().count() >= 7
    matched = match_back(lines, back, "seq", ["bucket", "line"])
    assert sorted(map(tuple, matched.collect())) == sorted(map(tuple, lines.collect()))


def test_written_lines_are_matched_in_one_shuffle(spark):
    source = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "c")], "seq bigint, line string")
    written = spark.createDataFrame([("a", "f"), ("a", "g"), ("b", "f"), ("b", "f"), ("c", "g"), ("d", "g")], "line string, file string")
    matched = match_back(source, written, "seq", ["line"])
    assert sorted(map(tuple, matched.collect()), key=str) == [(1, "a"), (2, "a"), (3, "b"), (4, "c"), (None, "b"), (None, "d")]
    plan = matched._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange") == 1


def test_text_scan_numbers_lines(spark, scratch):
    # Files made up for the test, including empty and blank lines and a big file read in several splits.
    os.makedirs(f"{scratch}/logs")
    files = {"a.txt": ["hello world", "", "  ", "last"], "logs/b.txt": [f"line {i} " + "x" * 50 for i in range(3000)]}
    for name, lines in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        out = text_scan(spark, scratch)
        got = {(r["path"], r["line_no"]): r["line"] for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    exp = {(name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}
    assert got == exp


def test_lines_and_file_names_are_exact(spark, tmp_path):
    (tmp_path / "a b+é%.txt").write_text("x\ry\n last \n", newline="")
    assert sorted(map(tuple, text_scan(spark, str(tmp_path)).collect())) == [
        ("a b+é%.txt", 1, "x\ry"), ("a b+é%.txt", 2, " last ")]
