"""Streaming jobs: the same rows in one or many micro-batches, with a stop and
restart, give the batch result."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from clickdata import BASE, at
from eddy.sinks.batches import FolderTable, read_appended
from eddy.streaming import frames as sframes
from eddy.streaming import joins as sjoins
from eddy.tables import CHANGE_LOG_SCHEMA, CONTROL_UPDATES_SCHEMA, read_stream

PV = "seq bigint, user_name string, url string, access_time string, arrival_ts timestamp"


def _rows_of(spark, folder):
    return read_appended(spark, FolderTable(folder))


def _page_views(spark, n=240):
    users = ["hot"] * 5 + ["a", "b", None, " hot", "HOT"]
    rows = [(i, users[i % len(users)], f"./p{i % 4}", at(i // 3 + (7 if i % 17 == 0 else 0)), None) for i in range(n)]
    return spark.createDataFrame(rows, PV)


def _write_batches(df, folder, n_files):
    """Write ``df`` as ``n_files`` files, one seq range each, in increasing modification time."""
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo + n_files) // n_files
    for i in range(n_files):
        chunk = df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(f"{folder}/b{i:03d}")
        for name in os.listdir(f"{folder}/b{i:03d}"):
            if name.endswith(".parquet"):
                target = f"{folder}/f{i:03d}.parquet"
                os.replace(f"{folder}/b{i:03d}/{name}", target)
                os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_clicks_keep_the_setting_of_their_hour(spark, scratch):
    hour = [BASE + dt.timedelta(hours=h) for h in range(4)]
    settings = [[(1, "./a", 10, hour[0]), (5, "./a", 11, hour[0])], [(3, "./a", 12, hour[2]), (7, "./a", None, hour[3])]]
    visits = [[(1, None, "./a", None, hour[0]), (2, None, "./b", None, hour[0])],
              [(3, None, "./a", None, hour[2]), (4, None, "./a", None, hour[3]), (5, None, None, None, hour[3])]]
    for part in (0, 1):
        spark.createDataFrame(settings[part], CONTROL_UPDATES_SCHEMA).write.mode("append").parquet(f"{scratch}/s")
        spark.createDataFrame(visits[part], PV).write.mode("append").parquet(f"{scratch}/v")
        sjoins.run_settings(read_stream(spark, f"{scratch}/s", "control_updates"), f"{scratch}/now", f"{scratch}/ck1")
        sjoins.run_config_lookup(read_stream(spark, f"{scratch}/v", "page_views"), f"{scratch}/now", f"{scratch}/out", f"{scratch}/ck2")
    got = read_appended(spark, FolderTable(f"{scratch}/out")).select("seq", "cfg_value")
    # The update of hour 2 has a lower seq than that of hour 0, so the older one stays.
    assert sorted(map(tuple, got.collect())) == [(1, 11), (2, None), (3, 11), (4, None), (5, None)]


def test_versions_of_two_feeds_meet_once_across_restarts(spark, scratch):
    def change(seq, table, op, image):
        return seq, f"cdc.campus.{table}", op, None, json.dumps(image), seq
    student, school = "student_info", "class_info"
    parts = [[change(1, student, "c", {"student_id": 1, "class_id": 7}), change(2, school, "c", {"class_id": 7, "school_id": 1})],
             [change(3, school, "u", {"class_id": 7, "school_id": 2}), change(4, student, "u", {"student_id": 1, "class_id": 7}),
              change(5, student, "c", {"student_id": 2}), change(6, student, "d", {"student_id": 1, "class_id": 7})]]
    for rows in parts:
        spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        sjoins.run_version_join(read_stream(spark, f"{scratch}/in", "change_log"),
                                (student, {"student_id": "bigint", "class_id": "bigint"}),
                                (school, {"class_id": "bigint", "school_id": "bigint"}), "class_id", "campus",
                                ["student_id", "class_id", "school_id"], f"{scratch}/out", f"{scratch}/ck", parts=2)
    assert sorted(map(tuple, _rows_of(spark, f"{scratch}/out").collect())) == [(1, 7, 1)] * 2 + [(1, 7, 2)] * 2


def test_frame_ingest_lands_redeliveries_once(spark, scratch):
    good = "WebPageAccessEvent{userName='u', url='./a', accessTime=t}".encode()
    rows = [("web", 0, i, None, good, None) for i in range(6)] + [("web", 0, 2, None, good, None),
                                                                  ("web", 0, 6, None, b"\xff", None)]
    frames = spark.createDataFrame([(j, *r) for j, r in enumerate(rows)],
                                   "seq bigint, topic string, partition int, offset bigint, key binary, value binary, "
                                   "timestamp timestamp")
    _write_batches(frames, f"{scratch}/in", 4)
    stream = read_stream(spark, f"{scratch}/in/*.parquet", "view_frames", files_per_batch=1)
    sframes.run_frame_ingest(stream, f"{scratch}/out", f"{scratch}/ck")
    sframes.run_frame_ingest(read_stream(spark, f"{scratch}/in/*.parquet", "view_frames", files_per_batch=1),
                             f"{scratch}/out", f"{scratch}/ck")
    landed = sorted(r["offset"] for r in sframes.read_landed(spark, f"{scratch}/out").collect())
    assert landed == [0, 1, 2, 3, 4, 5]


def _with_end_marker(spark, pv, folder, n_files):
    """Input files plus a last file holding one far-future click, so the watermark passes every real timer."""
    _write_batches(pv, folder, n_files)
    end = spark.createDataFrame([(10**9, "~end", "~end", "2200-01-01 00:00:00", None)], PV)
    end.coalesce(1).write.parquet(f"{folder}/end")
    for name in os.listdir(f"{folder}/end"):
        if name.endswith(".parquet"):
            os.replace(f"{folder}/end/{name}", f"{folder}/zz-end.parquet")
            os.utime(f"{folder}/zz-end.parquet", (1_800_000_000, 1_800_000_000))


@pytest.mark.parametrize("periodic", [True, False])
def test_stream_timers_equal_batch(spark, scratch, periodic):
    from eddy.operators import timers
    from eddy.operators.events import clicks
    from eddy.streaming import timers as stimers
    pv = _page_views(spark, 120)
    _with_end_marker(spark, pv, f"{scratch}/in", 3)
    stream = clicks(read_stream(spark, f"{scratch}/in/*.parquet", "page_views", files_per_batch=1),
                    required=("user_name",))
    job = stimers.run_periodic_reports if periodic else stimers.run_delayed_reports
    job(stream, "user_name", f"{scratch}/out", f"{scratch}/ck", "10 seconds", "1 minute")
    got = sorted(map(tuple, _rows_of(spark, f"{scratch}/out/reports").where("user_name <> '~end'").collect()))
    batch_clicks = clicks(pv, required=("user_name",))
    exp_df = (timers.periodic_reports(batch_clicks, "user_name", "10 seconds") if periodic
              else timers.delayed_counts(batch_clicks, "user_name", "10 seconds"))
    assert got == sorted(map(tuple, exp_df.collect()))


@pytest.mark.parametrize("periodic", [True, False])
def test_late_clicks_count_in_the_next_report(spark, scratch, periodic):
    from eddy.operators.events import clicks
    from eddy.streaming import timers as stimers
    job = stimers.run_periodic_reports if periodic else stimers.run_delayed_reports
    for i, seconds in enumerate(((0, 100), (20, 101, 200), (150, 400), (900,))):
        rows = [(i * 10 + n, "u", "./", at(s), None) for n, s in enumerate(seconds)]
        spark.createDataFrame(rows, PV).write.mode("append").parquet(f"{scratch}/in")
        job(clicks(read_stream(spark, f"{scratch}/in", "page_views")), "user_name", f"{scratch}/out", f"{scratch}/ck", "10 seconds", "5 seconds")
    got = sorted((round(r["fire_time"].timestamp() - BASE.timestamp()), r["pv"]) for r in _rows_of(spark, f"{scratch}/out/reports").collect())
    # The clicks at 20 s and 150 s come too late to arm a report of their own.
    assert got == ([(10, 1), (110, 4), (210, 6), (410, 7)] if periodic else [(10, 1), (110, 4), (111, 4), (210, 6), (410, 7)])
