"""Hosts for caller functions reproduce the native operators they generalise."""

from __future__ import annotations

import pandas as pd

from eddy.operators import custom
from eddy.operators.events import clicks
from eddy.operators.running import running_count


def test_scalar_and_filter(spark):
    df = spark.createDataFrame([(0, " U1 "), (1, "u2"), (2, None)], "seq bigint, user_name string")
    out = custom.apply_scalar(df, lambda s: s.str.strip().str.lower(), ["user_name"], "string", "v")
    assert [r["v"] for r in out.orderBy("seq").collect()] == ["u1", "u2", None]
    kept = custom.apply_filter(df, lambda s: s.fillna("").str.contains("2"), ["user_name"])
    assert [r["seq"] for r in kept.collect()] == [1]


def test_window_apply_sees_whole_window(click_stream):
    c = clicks(click_stream)

    def summary(key, start, end, rows: pd.DataFrame):
        return [(key, start, end, len(rows), ",".join(rows["url"]))]

    out = custom.window_apply(c, "user_name", "10 seconds", None, summary,
                              "user_name string, s bigint, e bigint, n bigint, urls string", ["seq", "url"])
    got = {(r["user_name"], r["s"]): (r["n"], r["urls"]) for r in out.collect()}
    assert got[("Anna", 1704067200000)] == (3, "home,login,home")


def test_null_keys_are_one_key_in_every_host(spark):
    rows = [(0, "a", 1), (1, None, 2), (2, "a", 3), (3, None, 4)]
    for some in (rows, [r for r in rows if r[1] is None]):
        df = spark.createDataFrame(some, "seq long, k string, ts_ms long")
        folded = custom.keyed_fold(df, "k", ["ts_ms"], lambda a, b: (a[0] + b[0],), "total long", block_size=2).collect()
        assert {(r["seq"], r["k"], r["total"]) for r in folded} == {
            (s, k, sum(v for t, j, v in some if j == k and t <= s)) for s, k, _ in some}
        applied = custom.window_apply(df, "k", 10, None, lambda k, a, b, g: [(k, len(g))], "k string, n long", ["seq"]).collect()
        assert {tuple(r) for r in applied} == {(k, 2) for _, k, _ in some}


def test_keys_of_few_rows_are_folded_in_one_pass(spark):
    df = spark.range(1_000).selectExpr("id AS seq", "cast(id % 100 AS string) AS k", "1L AS one")
    calls = spark.sparkContext.accumulator(0)

    def add(a, b):
        calls.add(1)
        return (a[0] + b[0],)

    assert custom.keyed_fold(df, "k", ["one"], add, "n long", block_size=50).where("n = 10").count() == 100
    assert calls.value == 900


def test_small_windows_come_as_lists(spark):
    df = spark.createDataFrame([(2, "a", 3), (1, "a", 4), (0, "b", 12)], "seq long, k string, ts_ms long")
    found = custom.window_apply(df, "k", 10, None, lambda k, a, b, g: [(k, type(g).__name__, g["seq"])], "k string, t string, seqs array<long>", ["seq"], as_lists=True)
    assert sorted(map(tuple, found.collect())) == [("a", "dict", [1, 2]), ("b", "dict", [0])]
