"""Running (per-event) results: ties, leaders, lateness, count windows, and the
blocked prefix scan against a naive sequential model."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickdata import ms
from eddy.operators import running as R
from eddy.operators.events import clicks
from eddy.operators.scan import Running, running


def test_running_count_and_leader(click_stream):
    c = click_stream.select("seq", "user_name")
    pv = [r["pv"] for r in R.running_count(c, "user_name").orderBy("seq").collect()]
    assert pv == [1, 1, 2, 3, 2, 4, 5, 1, 6]
    lead = [(r["leader"], r["leader_pv"]) for r in R.running_leader(c, "user_name").orderBy("seq").collect()]
    assert lead == [("Anna", 1), ("Bob", 1), ("Anna", 2), ("Anna", 3), ("Anna", 3), ("Anna", 4), ("Anna", 5),
                    ("Anna", 5), ("Anna", 6)]


def test_running_max_keeps_first_row_and_max_by_keeps_earliest_tie(spark):
    df = spark.createDataFrame([(0, "tea", 5, 70), (1, "tea", 2, 10), (2, "salt", 1, 8), (3, "tea", 9, 30), (4, "tea", 9, 40)],
                               "seq bigint, item string, price int, stock int")
    mx = R.running_max(df, "item", "price", ["stock"]).orderBy("seq").collect()
    assert [(r["max_value"], r["first_stock"]) for r in mx] == [(5, 70), (5, 70), (1, 8), (9, 70), (9, 70)]
    mb = R.running_max_by(df, "item", "price", ["stock"]).orderBy("seq").collect()
    assert [(r["best_value"], r["best_stock"], r["best_seq"]) for r in mb] == [
        (5, 70, 0), (5, 70, 0), (1, 8, 2), (9, 30, 3), (9, 30, 3)]


def test_running_max_by_ignores_null_values(spark):
    df = spark.createDataFrame([(0, "k", None), (1, "k", 5), (2, "k", None)], "seq bigint, k string, v bigint")
    out = R.running_max_by(df, "k", "v", []).orderBy("seq").collect()
    assert [(r["best_seq"], r["best_value"]) for r in out] == [(None, None), (1, 5), (1, 5)]


def test_late_rows_under_bounded_delay(spark):
    arrivals = [1, 14, 3, 15, 4]
    df = spark.createDataFrame([(i, ms(t)) for i, t in enumerate(arrivals)], "seq bigint, ts_ms bigint")
    late = [r["late"] for r in R.flag_late(df, 5000, 10000).orderBy("seq").collect()]
    assert late == [False, False, False, False, True]


def test_out_of_order_flags(spark):
    df = spark.createDataFrame([(0, 5), (1, 3), (2, 7), (3, 6)], "seq bigint, ts bigint")
    out = R.flag_out_of_order(df).orderBy("seq").collect()
    assert [(r["prev_max_ts"], r["out_of_order"]) for r in out] == [(None, False), (5, True), (5, False), (7, True)]


def test_count_window_mean(click_stream):
    c = clicks(click_stream, required=("user_name",)).select("seq", "user_name", "ts_ms")
    out = R.count_window_mean(c, "user_name", "ts_ms", 5).collect()
    assert [(r["user_name"], r["group_no"], r["mean"]) for r in out] == [("Anna", 0, 1704067208400.0)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)), min_size=1, max_size=40),
       st.sampled_from([1, 2, 3, 7, 1 << 20]))
def test_blocked_scan_matches_sequential_model(spark, rows, block):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq bigint, k string, v bigint")
    out = running(df, ["k"], ["seq"], [Running("n", "count"), Running("s", "sum", F.col("v")),
                                      Running("mx", "max", F.col("v"))], block_size=block)
    got = {r["seq"]: (r["n"], r["s"], r["mx"]) for r in out.collect()}
    n, s, mx = defaultdict(int), defaultdict(int), {}
    for i, (k, v) in enumerate(rows):
        n[k] += 1
        s[k] += v
        mx[k] = max(mx.get(k, v), v)
        assert got[i] == (n[k], s[k], mx[k])
    excl = running(df, [], ["seq"], [Running("p", "max", F.col("v"))], block_size=block, inclusive=False)
    prev = {r["seq"]: r["p"] for r in excl.collect()}
    for i in range(len(rows)):
        assert prev[i] == (max(v for _, v in rows[:i]) if i else None)
