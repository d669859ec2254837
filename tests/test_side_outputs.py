"""Jobs that set rows aside or go on where an earlier run stopped, on tables made up for the test."""

from __future__ import annotations

import pytest

from clickdata import BASE, at
from eddy.operators import custom, timers
from eddy.plans import etl, frames, running
from eddy.sinks.batches import FolderTable, read_appended
from eddy.sinks.topics import StoredTopic
from eddy.tables import SCHEMAS

MESSAGE = "WebPageAccessEvent{userName='u', url='./a', accessTime=t}".encode()


def _table(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_unreadable_times_are_written_aside(spark, scratch):
    _table(spark, scratch, "page_views", [(1, "a", "./", at(0), BASE), (2, "a", "./", "N/A", BASE), (3, "a", "./", None, BASE)])
    rejects = FolderTable(f"{scratch}/rejects")
    for _ in range(2):
        assert etl.normalize_event_time(spark, scratch, rejects=rejects).where("valid").count() == 1
    assert sorted(map(tuple, read_appended(spark, rejects).collect())) == [(2, "N/A")] * 2 + [(3, None)] * 2
    etl.click_log_ingest(spark, scratch, f"{scratch}/ingest")
    assert sorted(map(tuple, etl.ingest_rejects(spark, f"{scratch}/ingest").collect())) == [(2, "N/A"), (3, None)]


def test_late_clicks_are_a_side_output(spark, scratch):
    _table(spark, scratch, "page_views", [(i, "a", "./", at(s), BASE) for i, s in enumerate((3, 16, 5, 4, 17, 2))])
    assert sorted(r["seq"] for r in running.late_clicks(running.bounded_lateness(spark, scratch)).collect()) == [2, 3, 5]


def test_ingest_goes_on_behind_the_saved_offsets(spark, scratch):
    out = f"{scratch}/out"
    for offsets, expected in (((0, 1, 1), [0, 1]), ((0, 1, 2, 3), [0, 1, 2]), ((), [0, 1, 2]), ((4,), [0, 1, 2, 4])):
        _table(spark, scratch, "view_frames", [("web", 0, o, None, b"{}" if o == 3 else MESSAGE, BASE) for o in offsets])
        assert sorted(r["offset"] for r in frames.frame_ingest(spark, scratch, out).collect()) == expected
    assert [r["offset"] for r in read_appended(spark, FolderTable(f"{out}/rejects")).collect()] == [3]


def test_every_run_adds_to_the_topic(spark, scratch):
    _table(spark, scratch, "page_views", [(i, "a", "./", None, BASE) for i in range(7)])
    topic = StoredTopic(f"{scratch}/topic", "web")
    for runs in (1, 2):
        assert frames.frame_publish(spark, scratch, topic).count() == 7
        messages = topic.read(spark).select("partition", "offset")
        assert messages.count() == messages.distinct().count() == 7 * runs


@pytest.mark.parametrize("table,job", [("view_frames", frames.frame_ingest), ("page_views", frames.frame_publish), ("page_views", etl.normalize_event_time),
                                       ])
def test_empty_tables_give_no_rows(spark, scratch, table, job):
    _table(spark, scratch, table, [])
    assert job(spark, scratch).isEmpty()


def test_an_unbroken_chain_of_reports_spreads_over_tasks(spark, monkeypatch):
    parts = []
    real = timers.map_whole_groups

    def noted(df, keys, *rest):
        parts.append((keys, df))
        return real(df, keys, *rest)

    monkeypatch.setattr(timers, "map_whole_groups", noted)
    clicks = spark.range(40_000).selectExpr("'u' AS user_name", "id * 1000 AS ts_ms")
    found = timers.periodic_reports(clicks, "user_name", "10 seconds").collect()
    # A report 10 s after the first click arms the next with the click a second later.
    assert sorted((r["fire_time"].timestamp(), r["pv"]) for r in found) == [(t + 10, min(t + 11, 40_000)) for t in range(0, 40_000, 11)]
    by_block, by_key = parts[0], parts[1]
    assert by_block[0] == ["user_name", "_block"] and by_block[1].groupBy("_block").count().count() == 12
    assert by_key[0] == ["user_name"] and by_key[1].count() <= 12 * 11


def test_groups_arrive_whole_and_in_order(spark):
    rows = spark.range(2_000).selectExpr("id % 3 AS k", "id AS o")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = custom.map_sorted_groups(rows, ["k"], ["o"], lambda k, g: [(k[0], len(g), bool(g["o"].is_monotonic_increasing))], "k bigint, n bigint, ok boolean")
        assert sorted(map(tuple, got.collect())) == [(0, 667, True), (1, 667, True), (2, 666, True)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
