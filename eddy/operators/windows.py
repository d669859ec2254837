"""Event-time windows over click rows: assignment, counts, distinct visitors,
rankings, event lists and sessions.

Windows are half-open ``[start, start + size)`` with ``start`` a multiple of
``slide`` since the epoch.  A slide larger than the size leaves gaps whose rows
belong to no window.  Assignment is plain arithmetic on epoch milliseconds, so
it stays in generated code and grouping happens on longs; timestamps are made
only for the (much smaller) aggregated result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.events import to_millis
from eddy.operators.scan import Running, running

START = "window_start"
END = "window_end"
_START_MS = "_window_start_ms"
_MINUTE_US = 60_000_000


def assign_windows(df: DataFrame, size: int | str, slide: int | str | None = None,
                   ms_col: str = "ts_ms", out: str = _START_MS) -> DataFrame:
    """One row per (input row, window containing it), with the window start in ``out`` (ms).

    A row lies in ``ceil(size / slide)`` candidate windows at most; candidates
    that do not contain it (and gap rows, when slide > size) are filtered out.
    """
    size_ms = to_millis(size)
    slide_ms = to_millis(slide) if slide is not None else size_ms
    ms = F.col(ms_col)
    last_start = ms - F.pmod(ms, F.lit(slide_ms))
    n = max(1, math.ceil(size_ms / slide_ms))
    if n == 1:
        out_df = df.withColumn(out, last_start)
        if slide_ms > size_ms:
            out_df = out_df.where(F.pmod(ms, F.lit(slide_ms)) < size_ms)
        return out_df
    starts = F.array(*[last_start - F.lit(k * slide_ms) for k in range(n)])
    return (df.withColumn(out, F.explode(starts))
              .where(F.col(ms_col) < F.col(out) + F.lit(size_ms)))


def _with_bounds(df: DataFrame, size_ms: int, start_ms: str = _START_MS) -> DataFrame:
    return (df.withColumn(START, F.timestamp_millis(F.col(start_ms)))
              .withColumn(END, F.timestamp_millis(F.col(start_ms) + F.lit(size_ms))))


def _null_as_visitor(user: str) -> tuple[Column, Column]:
    """Exact distinct count where null is one visitor of its own."""
    return F.count_distinct(F.col(user)), F.max(F.col(user).isNull().cast("int"))


def window_counts(df: DataFrame, keys: list[str], size: int | str, slide: int | str | None = None,
                  ms_col: str = "ts_ms", count_name: str = "clicks") -> DataFrame:
    """Rows per window and key: ``window_start, window_end, *keys, count_name``.

    Partial aggregation runs before the shuffle, so a hot key costs one
    partial count per task rather than a skewed partition of raw rows.
    """
    size_ms = to_millis(size)
    agg = (assign_windows(df.select(ms_col, *keys), size, slide, ms_col)
           .groupBy(_START_MS, *keys).agg(F.count(F.lit(1)).alias(count_name)))
    return _with_bounds(agg, size_ms).select(START, END, *keys, count_name)


def window_unique(df: DataFrame, user: str, size: int | str, slide: int | str | None = None,
                  keys: tuple[str, ...] = (), ms_col: str = "ts_ms", with_pv: bool = False,
                  uv_name: str = "uv", pv_name: str = "pv") -> DataFrame:
    """Exact unique visitors per window (and keys); a null visitor counts as one.

    The distinct count is planned as two aggregations (by window and visitor,
    then by window), so no task ever holds every visitor of a window.
    """
    size_ms = to_millis(size)
    distinct, has_null = _null_as_visitor(user)
    aggs = [(distinct + has_null).alias(uv_name)]
    if with_pv:
        aggs.insert(0, F.count(F.lit(1)).alias(pv_name))
    agg = (assign_windows(df.select(ms_col, user, *keys), size, slide, ms_col)
           .groupBy(_START_MS, *keys).agg(*aggs))
    cols = [START, END, *keys] + ([pv_name] if with_pv else []) + [uv_name]
    return _with_bounds(agg, size_ms).select(*cols)


def views_per_visitor(df: DataFrame, user: str, size: int | str, ms_col: str = "ts_ms") -> DataFrame:
    """Page views, unique visitors and their ratio per tumbling window."""
    out = window_unique(df, user, size, None, ms_col=ms_col, with_pv=True)
    return out.withColumn("views_per_visitor", F.col("pv").cast("double") / F.col("uv").cast("double"))


def approx_window_unique(df: DataFrame, user: str, size: int | str, keys: tuple[str, ...] = (),
                         rsd: float = 0.02, ms_col: str = "ts_ms", start_name: str = START) -> DataFrame:
    """Exact page views and HyperLogLog++ unique visitors per tumbling window.

    One fixed-size sketch per group and no distinct shuffle: the cheap form of
    the unique-visitor report for very large logs.
    """
    size_ms = to_millis(size)
    agg = (assign_windows(df.select(ms_col, user, *keys), size, None, ms_col)
           .groupBy(_START_MS, *keys)
           .agg(F.count(F.lit(1)).alias("pv"),
                F.approx_count_distinct(F.col(user), rsd).cast("bigint").alias("approx_uv")))
    return agg.select(F.timestamp_millis(F.col(_START_MS)).alias(start_name), *keys, "pv", "approx_uv")


def top_n_per_window(counts: DataFrame, n: int, order: list[Column], partition: str = START,
                     rank_name: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows of each window by ``order`` and number them from 1.

    Spark plans ``row_number() <= n`` with a per-task group limit before the
    shuffle, so each task ships at most ``n`` rows per window.
    """
    w = Window.partitionBy(partition).orderBy(*order)
    return counts.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def window_event_lists(df: DataFrame, key: str, size: int | str, slide: int | str | None = None,
                       item: str = "seq", ms_col: str = "ts_ms") -> DataFrame:
    """Per window and key, the ascending list of ``item`` values and its length."""
    size_ms = to_millis(size)
    agg = (assign_windows(df.select(ms_col, key, item), size, slide, ms_col)
           .groupBy(_START_MS, key)
           .agg(F.sort_array(F.collect_list(item)).alias(item + "s"), F.count(F.lit(1)).alias("n_events")))
    return _with_bounds(agg, size_ms).select(START, END, key, item + "s", "n_events")


def sessions(df: DataFrame, key: str, gap: int | str, ts_col: str = "ts",
             block: int | str = "1 hour", first: tuple[str, ...] = ()) -> DataFrame:
    """Gap-based sessions per key: a new session starts at the first event and at
    every event at least ``gap`` after the previous one; a session ends at its
    last event plus ``gap``.

    Built as gaps-and-islands on running aggregates.  Events of a key in the
    same ``gap``-long span of time always share a session, so each span becomes
    one row, partly before the shuffle.  Each row gets the last event of its
    key's earlier rows, session starts are summed into session numbers, and
    sessions are aggregated.  However busy a key is, it has one row per ``gap``
    at most.  Only for gaps under a minute can that be many rows; time is then
    cut into ``block``-long pieces, which spread a key over many tasks.

    ``first`` names columns to report from each session's first event (ties at
    the same instant go to the first of those columns, e.g. ``("seq", "url")``);
    they come out as ``first_<name>``.
    """
    gap_us = to_millis(gap) * 1000
    block_us = to_millis(block) * 1000 if gap_us < _MINUTE_US else None
    t = F.col("_t")
    aggs = [F.min(t).alias("_s"), F.max(t).alias("_e"), F.count(F.lit(1)).alias("_n")]
    if first:
        aggs.append(F.min(F.struct(t, F.struct(*[F.col(c) for c in first]).alias("_first"))).alias("_f"))
    spans = (df.select(key, F.unix_micros(F.col(ts_col)).alias("_t"), *first)
               .groupBy(key, (t - F.pmod(t, F.lit(max(gap_us, 1)))).alias("_span")).agg(*aggs).drop("_span"))
    prev = running(spans, [key], ["_s"], [Running("_prev", "max", F.col("_e"))], block_us, inclusive=False)
    starts = prev.withColumn(
        "_new", (F.col("_prev").isNull() | (F.col("_s") - F.col("_prev") >= gap_us)).cast("bigint"))
    numbered = running(starts, [key], ["_s"], [Running("_sid", "sum", F.col("_new"))], block_us)
    session_aggs = [F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("clicks")]
    if first:
        session_aggs.append(F.min("_f").alias("_f"))
    out = numbered.groupBy(key, "_sid").agg(*session_aggs)
    return out.select(key, F.timestamp_micros("_s").alias("session_start"),
                      F.timestamp_micros(F.col("_e") + F.lit(gap_us)).alias("session_end"), "clicks",
                      *[F.col("_f._first")[c].alias(f"first_{c}") for c in first])
