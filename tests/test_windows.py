"""Windowed reports on the hand-worked click stream (times in seconds after 2024-01-01)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickdata import at, ms
from eddy.operators import windows as W
from eddy.operators.events import clicks


def _by_window(rows, value_cols):
    out = {}
    for r in rows:
        start = (r["window_start"].timestamp() * 1000 - ms(0)) / 1000
        out.setdefault(int(start), {})[r[value_cols[0]]] = r[value_cols[1]] if len(value_cols) > 1 else None
    return out


def test_gapped_windows_skip_gap_rows(click_stream):
    c = clicks(click_stream, required=("user_name",))
    rows = W.window_counts(c, ["user_name"], "10 seconds", "15 seconds", count_name="pv").collect()
    assert _by_window(rows, ["user_name", "pv"]) == {0: {"Anna": 3, "Bob": 1}, 15: {"Anna": 1, "Carter": 1}}
    assert all((r["window_end"] - r["window_start"]).total_seconds() == 10 for r in rows)


def test_views_per_visitor(click_stream):
    rows = W.views_per_visitor(clicks(click_stream), "user_name", "10 seconds").collect()
    got = {int((r["window_start"].timestamp() * 1000 - ms(0)) / 1000): r["views_per_visitor"] for r in rows}
    assert got == {0: 2.0, 10: 1.5, 20: 1.0}


def test_unique_visitors_count_null_as_one(spark, click_stream):
    extra = spark.createDataFrame([(9, None, "home", "2024-01-01 00:00:05", None)], click_stream.schema)
    rows = W.window_unique(clicks(click_stream.unionByName(extra)), "user_name", "20 seconds").collect()
    got = {int((r["window_start"].timestamp() * 1000 - ms(0)) / 1000): r["uv"] for r in rows}
    assert got == {0: 3, 20: 2}


def test_sliding_counts_and_top_one(click_stream):
    counts = W.window_counts(clicks(click_stream), ["url"], "10 seconds", "5 seconds")
    got = _by_window(counts.collect(), ["url", "clicks"])
    assert got == {-5: {"home": 2, "login": 1}, 0: {"home": 3, "login": 1},
                   5: {"home": 1, "login": 1, "market": 1}, 10: {"home": 1, "login": 1, "market": 1},
                   15: {"home": 2}, 20: {"home": 1, "login": 1}, 25: {"login": 1}}
    assert sum(r["clicks"] for r in counts.collect()) == 2 * 9
    top = W.top_n_per_window(counts, 1, [F.col("clicks").desc(), F.col("url").asc()]).collect()
    winners = {int((r["window_start"].timestamp() * 1000 - ms(0)) / 1000): r["url"] for r in top}
    assert winners == {-5: "home", 0: "home", 5: "home", 10: "home", 15: "home", 20: "home", 25: "login"}


def test_event_lists_per_user_window(click_stream):
    bob = clicks(click_stream).where(F.col("user_name") == "Bob")
    rows = W.window_event_lists(bob, "user_name", "10 seconds", "5 seconds").collect()
    got = {int((r["window_start"].timestamp() * 1000 - ms(0)) / 1000): (r["seqs"], r["n_events"]) for r in rows}
    assert got == {-5: ([1], 1), 0: ([1], 1), 5: ([4], 1), 10: ([4], 1)}


def test_sessions_split_at_exact_gap(spark):
    rows = [(0, "a", "x", "2024-01-01 00:00:00", None), (1, "a", "x", "2024-01-01 00:29:59", None),
            (2, "a", "x", "2024-01-01 00:59:59", None), (3, "a", "x", "2024-01-01 00:59:59", None)]
    df = spark.createDataFrame(rows, "seq bigint, user_name string, url string, access_time string, arrival_ts timestamp")
    out = sorted((r["session_start"].isoformat(), r["session_end"].isoformat(), r["clicks"])
                 for r in W.sessions(clicks(df), "user_name", "30 minutes").collect())
    assert out == [("2024-01-01T00:00:00", "2024-01-01T00:59:59", 2),
                   ("2024-01-01T00:59:59", "2024-01-01T01:29:59", 2)]


def _sessions(rows, gap):
    """(user, start, last click, clicks, url of the first click) of rows (seq, user, url, seconds)."""
    found = []
    for seq, user, url, t in sorted(rows, key=lambda r: (r[1], r[3], r[0])):
        if found and found[-1][0] == user and t - found[-1][2] < gap:
            found[-1][2:4] = [t, found[-1][3] + 1]
        else:
            found.append([user, t, t, 1, url])
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("gap", [0, 7, 60, 1800])
def test_sessions_equal_a_walk_over_sorted_clicks(spark, gap):
    times = [0, 0, 3, 6, 7, 13, 20, 26, 59, 60, 119, 179, 1799, 1800, 3599, 3600, 5399, 7200, 9001, -1, -1801, -3601]
    rows = [(i, user, None if i % 5 == 0 else f"./{i}", t * (1 + j)) for j, user in enumerate(("a", "b", "")) for i, t in enumerate(times)]
    rows += rows[::4]  # some clicks are delivered twice
    df = spark.createDataFrame([(s, u, url, at(t), None) for s, u, url, t in rows],
                               "seq bigint, user_name string, url string, access_time string, arrival_ts timestamp")
    out = W.sessions(clicks(df), "user_name", gap * 1000, first=("seq", "url"))
    got = out.select("user_name", (F.unix_seconds("session_start") - ms(0) // 1000).alias("start"),
                     (F.unix_seconds("session_end") - ms(0) // 1000 - gap).alias("last"), "clicks", "first_url").collect()
    assert sorted(map(tuple, got), key=str) == _sessions(rows, gap or 0.5)  # without a gap, only clicks of the same second stay together


def test_approx_unique_visitors_close_to_exact(spark):
    rows = [(i, f"u{i % 997}", "./home", f"2024-01-01 00:{(i // 1000) % 60:02d}:00", None) for i in range(5000)]
    df = spark.createDataFrame(rows, "seq bigint, user_name string, url string, access_time string, arrival_ts timestamp")
    out = W.approx_window_unique(clicks(df), "user_name", "1 hour").first()
    assert out["pv"] == 5000
    assert abs(out["approx_uv"] - 997) <= 0.1 * 997
