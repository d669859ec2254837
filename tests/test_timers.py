"""Timer jobs on the hand-worked click stream: delayed, periodic and follow-up callbacks."""

from __future__ import annotations

import bisect
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from clickdata import ms
from eddy.operators import timers
from eddy.operators.events import clicks


def _fires(rows, name="pv"):
    return sorted((r["user_name"], round((r["fire_time"].timestamp() * 1000 - ms(0)) / 1000), r[name]) for r in rows)


def test_delayed_cumulative_counts(click_stream):
    c = clicks(click_stream, required=("user_name",))
    got = _fires(timers.delayed_counts(c, "user_name", "10 seconds").collect())
    assert got == sorted([("Anna", 11, 3), ("Anna", 14, 4), ("Anna", 19, 5), ("Anna", 22, 5), ("Anna", 26, 5),
                          ("Anna", 37, 6), ("Bob", 13, 2), ("Bob", 20, 2), ("Carter", 31, 1)])


def test_periodic_reports(click_stream):
    c = clicks(click_stream, required=("user_name",))
    got = _fires(timers.periodic_reports(c, "user_name", "10 seconds").collect())
    assert got == sorted([("Anna", 11, 3), ("Anna", 22, 5), ("Anna", 37, 6), ("Bob", 13, 2), ("Carter", 31, 1)])


def test_followups_are_distinct(click_stream, spark):
    dup = click_stream.unionByName(click_stream.limit(1))
    got = _fires(timers.followups(clicks(dup), "user_name", "10 seconds").collect(), "triggers")
    assert ("Anna", 11, 2) in got and len(got) == 9


def test_reports_use_as_many_tasks_as_the_log_needs(spark, monkeypatch):
    monkeypatch.setattr(timers, "TASK_ROWS", 50)
    log = spark.range(1_000).selectExpr("concat('u', id % 200) AS user_name", "id * 1000 AS ts_ms")
    for reports in (timers.delayed_counts, timers.periodic_reports):
        found = reports(log, "user_name", "10 seconds")
        assert found.count() == 1_000 and found.rdd.getNumPartitions() == 21


def test_large_keys_get_the_same_reports(spark):
    log = spark.range(600).selectExpr("if(id % 3 = 0, 'v', 'u') AS user_name", "id * id % 1009 * 20000 AS ts_ms")
    for reports in (timers.delayed_counts, timers.periodic_reports):
        whole, cut = (sorted(map(tuple, reports(log, "user_name", "1 minute", large_key=n).collect())) for n in (1_000, 300))
        assert whole == cut and {r[0] for r in whole} == {"u", "v"}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u", "v"]), st.integers(0, 60)), min_size=1, max_size=40))
def test_periodic_reports_match_sequential_model(spark, events):
    df = spark.createDataFrame([(u, t * 1000) for u, t in events], "user_name string, ts_ms bigint")
    got = sorted((r["user_name"], r["fire_time"].timestamp(), r["pv"])
                 for r in timers.periodic_reports(df, "user_name", 10_000, block_ms=7_000).collect())
    by = defaultdict(list)
    for u, t in events:
        by[u].append(t)
    exp = []
    for u, ts in by.items():
        ts.sort()
        fire = None
        for t in ts:
            if fire is None or t > fire:
                fire = t + 10
                exp.append((u, float(fire), bisect.bisect_right(ts, fire)))
    assert got == sorted(exp)
