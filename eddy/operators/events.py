"""Click events: typing the raw log and setting unreadable rows aside."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import EVENT_TIME_FORMAT, epoch_millis, parse_event_time

_UNITS_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "m": 60_000, "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


def to_millis(duration: int | str) -> int:
    """``"10 seconds"``, ``"5 s"``, ``"1 hour"`` or an int of milliseconds -> milliseconds."""
    if isinstance(duration, int):
        return duration
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", duration)
    if not m or m.group(2).lower() not in _UNITS_MS:
        raise ValueError(f"unreadable duration: {duration!r}")
    return int(m.group(1)) * _UNITS_MS[m.group(2).lower()]


def with_event_time(df: DataFrame, text_col: str = "access_time", ts_col: str = "ts",
                    ms_col: str | None = "ts_ms", fmt: str = EVENT_TIME_FORMAT,
                    on_error: str = "null") -> DataFrame:
    """Add the parsed event time (``ts``) and its epoch milliseconds (``ts_ms``).

    ``on_error="null"`` (default) leaves unreadable rows with null times;
    ``on_error="epoch"`` gives them ``ts_ms = 0`` instead.
    """
    out = df.withColumn(ts_col, parse_event_time(text_col, fmt))
    if ms_col:
        ms = epoch_millis(ts_col)
        if on_error == "epoch":
            ms = F.coalesce(ms, F.lit(0).cast("bigint"))
        out = out.withColumn(ms_col, ms)
    return out


def clicks(page_views: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the raw log with a readable event time (and non-null ``required`` columns).

    Adds ``ts`` and ``ts_ms``.  Null checks reach the Parquet scan.  The parsed
    time comes out of a one-element generator: a filter on a generator's
    output stays above it, so the (costly) parse runs once per row instead of
    once in the filter and again in the projection.
    """
    cond = F.col("access_time").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    parsed = page_views.where(cond).select(
        "*", F.inline(F.array(F.struct(parse_event_time("access_time").alias("ts")))))
    return parsed.where(F.col("ts").isNotNull()).withColumn("ts_ms", epoch_millis("ts"))


def split_valid(df: DataFrame, ts_col: str = "ts") -> tuple[DataFrame, DataFrame]:
    """(rows with a readable time, rows without) from a frame that has ``ts_col``."""
    return df.where(F.col(ts_col).isNotNull()), df.where(F.col(ts_col).isNull())
