"""Event-time timers as set-based jobs.

A keyed stream processor that "sets a timer ``delay`` after each event" and
reports when it fires is, over a bounded log, a set of (key, fire time)
pairs plus an as-of count.  Tasks walk the sorted times of whole keys, and
there are as many tasks as the log needs.  Only keys with very many events are
cut into blocks of time, with joins and prefix scans.  The Python hook is needed
only for the data-dependent re-arming chain of ``periodic_reports``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.custom import map_whole_groups
from eddy.operators.events import to_millis
from eddy.operators.scan import Running, running
from eddy.session import tasks_for

TIME_BLOCK_MS = 3_600_000
#: Events that a task sorts, about.
TASK_ROWS = 1_000_000
#: Keys with more events are cut into blocks of time.
LARGE_KEY = 1 << 15


def _by_size(df: DataFrame, key: str, large_key: int) -> tuple[DataFrame, DataFrame | None, int | None]:
    """The rows of small keys, those of large keys (None without any), and how many tasks the rows need.

    That number is None for few rows, which Spark deals out by itself.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # At most one key per ``large_key`` rows is large, so the list stays short.
    rows, large = counts.agg(F.sum("_n"), F.collect_list(F.when(F.col("_n") > large_key, F.col(key)))).first()
    tasks = tasks_for(df.sparkSession, rows or 0, TASK_ROWS)
    if not large:
        return df, None, tasks
    is_large = F.coalesce(F.col(key).isin(large), F.lit(False))
    return df.where(~is_large), df.where(is_large), tasks


def followups(df: DataFrame, key: str, delay: int | str, ts_ms: str = "ts_ms") -> DataFrame:
    """One callback per (key, event time + delay); ``triggers`` counts the events asking for it."""
    d = to_millis(delay)
    return (df.groupBy(key, (F.col(ts_ms) + F.lit(d)).alias("_fire_ms"))
              .agg(F.count(F.lit(1)).alias("triggers"))
              .select(key, F.timestamp_millis("_fire_ms").alias("fire_time"), "triggers"))


def count_at(events: DataFrame, fires: DataFrame, key: str, ts_ms: str = "ts_ms",
             fire_ms: str = "fire_ms", name: str = "pv", block_ms: int = TIME_BLOCK_MS) -> DataFrame:
    """For each (key, fire_ms) of ``fires``: the key's events with time <= fire_ms.

    Events are first counted per (key, time); fire rows are merged into that
    timeline after the events of the same instant, and a running sum over
    time blocks gives the as-of count without a range join.
    """
    per_time = (events.groupBy(key, F.col(ts_ms).alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
                      .withColumn("_kind", F.lit(0)))
    marks = fires.select(key, F.col(fire_ms).alias("_t"), F.lit(0).cast("bigint").alias("_n"),
                         F.lit(1).alias("_kind")).distinct()
    timeline = per_time.unionByName(marks)
    summed = running(timeline, [key], ["_t", "_kind"], [Running(name, "sum", F.col("_n"))], block_ms)
    return summed.where(F.col("_kind") == 1).select(key, F.col("_t").alias(fire_ms), name)


def delayed_counts(df: DataFrame, key: str, delay: int | str, ts_ms: str = "ts_ms", large_key: int = LARGE_KEY) -> DataFrame:
    """``delay`` after every event, the key's lifetime events up to that moment."""
    d = to_millis(delay)
    small, large, tasks = _by_size(df.select(key, ts_ms), key, large_key)
    in_order = Window.partitionBy(key).orderBy(ts_ms)
    counted = (small.repartition(tasks, key) if tasks else small).select(
        key, (F.col(ts_ms) + F.lit(d)).alias("fire_ms"), F.lag(ts_ms).over(in_order).eqNullSafe(F.col(ts_ms)).alias("_again"),
        F.count(F.lit(1)).over(in_order.rangeBetween(Window.unboundedPreceding, d)).alias("pv"))
    out = counted.where(~F.col("_again")).drop("_again")
    if large is not None:
        fires = large.select(key, (F.col(ts_ms) + F.lit(d)).alias("fire_ms")).distinct()
        out = out.unionByName(count_at(large, fires, key, ts_ms))
    return out.select(key, F.timestamp_millis("fire_ms").alias("fire_time"), "pv")


def _reached(group: np.ndarray, t: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """For each row the number of rows in earlier groups, or in its own with a time up to ``reach``.

    Rows are sorted by ``group`` (whole numbers from 0) and time ``t``.
    """
    low = int(t.min())
    width = int(max(t.max(), reach.max())) - low + 1
    if (int(group[-1]) + 1) * width >= 1 << 63:
        raise ValueError("too many keys or too long a time for one task")
    return np.searchsorted(group * width + (t - low), group * width + (reach - low), side="right")


def _next_starts(group: np.ndarray, t: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """For each row the first later one of its group whose time is above ``reach``; the row itself if there is none."""
    found, own = _reached(group, t, reach), np.arange(len(t))
    inside = found < len(t)
    inside[inside] = group[found[inside]] == group[inside]
    return np.where(inside, found, own)


def _last_starts(following: np.ndarray) -> np.ndarray:
    """Where the chain from each row ends: jumps double until nothing moves."""
    while not np.array_equal(jump := following[following], following):
        following = jump
    return following


def _on_chain(following: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which rows the chains from ``starts`` pass."""
    passed = np.zeros(len(following), dtype=bool)
    passed[starts] = True
    while True:
        passed[following[passed]] = True
        jump = following[following]
        if np.array_equal(jump, following):
            return passed
        following = jump


def _number_groups(pdf: pd.DataFrame, columns: list[str]) -> np.ndarray:
    changed = np.zeros(len(pdf), dtype=bool)
    for c in columns:
        changed[1:] |= pdf[c].to_numpy()[1:] != pdf[c].to_numpy()[:-1]
    return np.cumsum(changed).astype(np.int64)


def periodic_reports(df: DataFrame, key: str, interval: int | str, ts_ms: str = "ts_ms",
                     block_ms: int = TIME_BLOCK_MS, large_key: int = LARGE_KEY) -> DataFrame:
    """One pending report per key: the first event arms a report ``interval`` later;
    after it fires, the first event strictly later arms the next one.  Each
    report carries the key's lifetime events up to its fire time.

    One task follows the chain of a key, except for keys with more than ``large_key`` events.
    """
    iv, key_type = to_millis(interval), df.schema[key].dataType.simpleString()
    small, large, tasks = _by_size(df.where(F.col(key).isNotNull()).select(key, F.col(ts_ms).alias("_t")), key, large_key)

    def reports(pdf: pd.DataFrame) -> pd.DataFrame:
        t, group = pdf["_t"].to_numpy(dtype=np.int64), _number_groups(pdf, [key])
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        passed = _on_chain(_next_starts(group, t, t + iv), first)
        pv = _reached(group, t, t + iv) - first[group]
        return pd.DataFrame({key: pdf[key][passed], "fire_ms": t[passed] + iv, "pv": pv[passed]})

    cut = None if large is None else count_at(large, _chains_by_block(large, key, iv, max(block_ms, 2 * iv)), key, "_t")
    out = map_whole_groups(small, [key], ["_t"], reports, f"{key} {key_type}, fire_ms bigint, pv bigint", tasks)
    out = out if cut is None else out.unionByName(cut)
    return out.select(key, F.timestamp_millis("fire_ms").alias("fire_time"), "pv")


def _chains_by_block(df: DataFrame, key: str, iv: int, block: int) -> DataFrame:
    """When the periodic reports of large keys fire, from their events' times ``_t``.

    Which event arms a report depends on all reports before it, so a key's chain
    looks sequential.  It is cut into blocks of time that tasks work on at once:

    1. A chain can enter a block only through its first events, within the interval ``iv``
       of the block's start.  For each of these, the block tells when the last report
       that it leads to fires.
    2. These few rows per block are joined to chains, key by key, which gives the one
       event through which the key's chain really enters each block.
    3. Every block follows its part of the chain from there.
    """
    key_type = df.schema[key].dataType.simpleString()
    times = df.select(key, F.floor(F.col("_t") / block).alias("_block"), "_t").distinct()

    def entries(pdf: pd.DataFrame) -> pd.DataFrame:
        t, group = pdf["_t"].to_numpy(dtype=np.int64), _number_groups(pdf, [key, "_block"])
        last = _last_starts(_next_starts(group, t, t + iv))
        first = np.append(True, group[1:] != group[:-1])
        first[1:] |= t[:-1] - pdf["_block"].to_numpy(dtype=np.int64)[:-1] * block < iv
        return pdf[first].assign(_fires=t[last][first] + iv)

    def entered(pdf: pd.DataFrame) -> pd.DataFrame:
        t, group = pdf["_t"].to_numpy(dtype=np.int64), _number_groups(pdf, [key])
        following = _next_starts(group, t, pdf["_fires"].to_numpy(dtype=np.int64))
        return pdf[_on_chain(following, np.append(True, group[1:] != group[:-1]))][[key, "_block", "_t"]]

    def fires(pdf: pd.DataFrame) -> pd.DataFrame:
        t, group = pdf["_t"].to_numpy(dtype=np.int64), _number_groups(pdf, [key, "_block"])
        passed = _on_chain(_next_starts(group, t, t + iv), pdf["_entered"].to_numpy(dtype=bool))
        return pd.DataFrame({key: pdf[key][passed], "fire_ms": t[passed] + iv})

    block_rows = f"{key} {key_type}, _block bigint, _t bigint"
    chains = map_whole_groups(map_whole_groups(times, [key, "_block"], ["_t"], entries, f"{block_rows}, _fires bigint"),
                              [key], ["_t"], entered, block_rows)
    marked = times.join(chains.withColumn("_entered", F.lit(True)), [key, "_block", "_t"], "left").withColumn(
        "_entered", F.coalesce("_entered", F.lit(False)))
    return map_whole_groups(marked, [key, "_block"], ["_t"], fires, f"{key} {key_type}, fire_ms bigint")
