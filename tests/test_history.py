"""Validity periods and journeys on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from clickdata import BASE, at
from eddy.operators.history import latest_per_instant, periods
from eddy.plans.journeys import checkout_funnel, unified_click_store

HOUR = 3_600_000


def test_periods_join_equal_states_and_leave_gaps(spark):
    rows = [("a", 1, 1, True, 7), ("a", 2, 2, True, 7),             # stays the same
            ("a", 5 * HOUR, 3, True, None), ("a", 5 * HOUR, 4, True, 8),  # the higher seq counts
            ("a", 9 * HOUR, 5, False, None), ("a", 9 * HOUR + 1, 6, True, 8),
            ("b", 3, 7, False, None), ("b", 4, 8, True, None), (None, 4, 9, True, 1)]
    changes = spark.createDataFrame(rows, "k string, t bigint, seq bigint, alive boolean, v bigint")
    got = periods(latest_per_instant(changes, "k", "t", "seq", "alive", "v"), "k", "t", "alive", "v")
    assert sorted(map(tuple, got.collect())) == [
        ("a", 7, 1, 5 * HOUR), ("a", 8, 5 * HOUR, 9 * HOUR), ("a", 8, 9 * HOUR + 1, None), ("b", None, 4, None)]


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def _clicks(spark, folder, rows):
    _table(spark, folder, "page_views", [(i, u, url, at(t), BASE + dt.timedelta(seconds=t)) for i, (u, url, t) in enumerate(rows)],
           "seq bigint, user_name string, url string, access_time string, arrival_ts timestamp")


def test_funnel_needs_the_steps_in_order_within_a_session(spark, scratch):
    _clicks(spark, scratch, [
        ("all", "./home", 0), ("all", "./item/1", 0), ("all", "./checkout", 0),      # one instant, in log order
        ("early", "./item/1", 1), ("early", "./home", 2), ("early", "./checkout", 3),
        ("pause", "./home", 0), ("pause", "./item/1", 1800), ("pause", "./checkout", 1801),
        ("next", "./home", 3500), ("next", "./item/2", 3700), ("next", "./home", 3701), (None, "./home", 5)])
    assert [tuple(r)[1:] for r in checkout_funnel(spark, scratch).collect()] == [(4, 2, 1)]


def test_click_store_counts_both_sources_and_a_rerun_changes_nothing(spark, scratch):
    _clicks(spark, scratch, [("a", "./x", 1), ("a", "./x", 1), (None, "./y", 2)])
    text = f"WebPageAccessEvent{{userName='%s', url='%s', accessTime={at(1)}}}"
    frames = [("t", 0, 0, None, (text % ("a", "./x")).encode(), BASE), ("t", 0, 0, None, (text % ("a", "./x")).encode(), BASE),
              ("t", 0, 1, None, (text % ("null", "./z")).encode(), BASE), ("t", 0, 2, None, b"{}", BASE)]
    _table(spark, scratch, "view_frames", frames,
           "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp")
    for _ in range(2):
        rows = unified_click_store(spark, scratch, f"{scratch}/store").select("user_name", "url", "log_rows", "bus_messages")
        assert sorted(map(tuple, rows.collect()), key=str) == [("a", "./x", 2, 1), (None, "./y", 1, 0), (None, "./z", 0, 1)]
        assert spark.read.parquet(f"{scratch}/store/rejected_messages").count() == 1
