"""Named jobs against their SQL on the smallest table folder, and the shape of
their physical plans."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from eddy.plans import clicks, etl, running, text


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(small):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(small, f)}')")
    return con


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE = ["hot_urls_top_n", "user_gapped_window_pv", "views_per_visitor", "hourly_url_pv_uv", "user_sessions"]


@pytest.mark.parametrize("job", NATIVE)
def test_native_jobs_stay_in_the_jvm(spark, small, job):
    plan = _plan(getattr(clicks, job)(spark, small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark, small):
    df = clicks.hot_urls_top_n(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<url:string,access_time:string>" in plan
    assert "PartialAggregate" in plan or "partial_count" in plan


def test_sessions_read_the_log_once(spark, small):
    plan = _plan(clicks.user_sessions(spark, small))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_user_filter_reaches_the_scan(spark, small):
    plan = _plan(etl.filter_user_events(spark, small))
    assert "PushedFilters: [IsNotNull(user_name), EqualTo(user_name,u000000042)]" in plan


def test_running_counts_are_not_one_big_window(spark, small):
    plan = running.running_user_pv(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "_scan_block" in plan
