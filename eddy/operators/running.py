"""Per-row running results in arrival (``seq``) order.

Every operator emits one row per input row, as a stream processor would after
each event.  All of them are built on the blocked prefix scan of
``eddy.operators.scan``, so a visitor holding a third of the log still spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.scan import Running, running
from eddy.operators.windows import END, START

SEQ_BLOCK = 1 << 20


def running_count(df: DataFrame, key: str, name: str = "pv", order: str = "seq",
                  block_size: int = SEQ_BLOCK) -> DataFrame:
    """Rows of the key at or before each row (1, 2, 3, ... per key)."""
    return running(df, [key], [order], [Running(name, "count")], block_size)


def running_max(df: DataFrame, key: str, field: str, others: list[str], order: str = "seq",
                block_size: int = SEQ_BLOCK) -> DataFrame:
    """Running maximum of ``field`` per key; ``first_<other>`` keep the key's first row.

    Null values never change the maximum.
    """
    first = F.struct(F.col(order).alias("o"), *[F.col(c).alias(c) for c in others])
    out = running(df, [key], [order], [Running("max_value", "max", F.col(field)),
                                       Running("_first", "min", first)], block_size)
    return out.select(*df.columns, "max_value",
                      *[F.col("_first")[c].alias(f"first_{c}") for c in others])


def running_max_by(df: DataFrame, key: str, field: str, carried: list[str], order: str = "seq",
                   block_size: int = SEQ_BLOCK) -> DataFrame:
    """The whole row holding the largest ``field`` so far per key; the earliest wins a tie.

    Rows with a null ``field`` are never chosen; ``best_*`` stay null until
    the key has a value.
    """
    best = F.when(F.col(field).isNotNull(), F.struct(
        F.col(field).alias("v"), (-F.col(order)).alias("neg_order"),
        *[F.col(c).alias(c) for c in carried]))
    out = running(df, [key], [order], [Running("_best", "max", best)], block_size)
    return out.select(*df.columns,
                      (-F.col("_best.neg_order")).alias(f"best_{order}"),
                      F.col("_best.v").alias("best_value"),
                      *[F.col("_best")[c].alias(f"best_{c}") for c in carried])


def running_leader(df: DataFrame, key: str, order: str = "seq", block_size: int = SEQ_BLOCK) -> DataFrame:
    """After each row, the key with the most rows so far; the one that reached it last wins a tie.

    Counts only grow, so the leader is the running maximum of
    ``(count at that row, order, key)`` over all earlier rows: a keyless
    prefix scan over blocks of ``order``.
    """
    counted = running_count(df, key, "_pv", order, block_size)
    lead = running(counted, [], [order],
                   [Running("_lead", "max", F.struct(F.col("_pv").alias("pv"), F.col(order).alias("o"),
                                                      F.col(key).alias("k")))], block_size)
    return lead.select(*df.columns, F.col("_lead.k").alias("leader"), F.col("_lead.pv").alias("leader_pv"))


def previous_max(df: DataFrame, value: str, name: str, order: str = "seq",
                 block_size: int = SEQ_BLOCK) -> DataFrame:
    """The largest ``value`` among rows strictly before each row in ``order`` (null for the first)."""
    return running(df, [], [order], [Running(name, "max", F.col(value))], block_size, inclusive=False)


def flag_out_of_order(df: DataFrame, ts: str = "ts", order: str = "seq",
                      block_size: int = SEQ_BLOCK) -> DataFrame:
    """A feed expected in time order: flag rows whose time is below the maximum seen before."""
    out = previous_max(df, ts, "prev_max_ts", order, block_size)
    return out.withColumn("out_of_order", F.coalesce(F.col(ts) < F.col("prev_max_ts"), F.lit(False)))


def flag_late(df: DataFrame, delay_ms: int, size_ms: int, ts_ms: str = "ts_ms", order: str = "seq",
              block_size: int = SEQ_BLOCK) -> DataFrame:
    """Rows that miss their tumbling window under a bounded out-of-order allowance.

    With watermark ``max(earlier times) - delay``, a row is late when its
    window has already closed: ``window_end <= watermark``.  The first row is
    never late.
    """
    out = previous_max(df, ts_ms, "_prev_max_ms", order, block_size)
    start = F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(size_ms))
    out = out.withColumn("_start_ms", start)
    late = F.coalesce(F.col("_start_ms") + F.lit(size_ms) <= F.col("_prev_max_ms") - F.lit(delay_ms),
                      F.lit(False))
    return out.select(*df.columns, F.timestamp_millis("_start_ms").alias(START),
                      F.timestamp_millis(F.col("_start_ms") + F.lit(size_ms)).alias(END), late.alias("late"))


def count_window_mean(df: DataFrame, key: str, value: str, n: int, order: str = "seq",
                      block_size: int = SEQ_BLOCK) -> DataFrame:
    """Mean of ``value`` over each run of ``n`` consecutive rows of a key; a short last run is dropped."""
    numbered = running_count(df, key, "_rn", order, block_size)
    grouped = numbered.withColumn("group_no", F.floor((F.col("_rn") - 1) / F.lit(n)).cast("bigint"))
    return (grouped.groupBy(key, "group_no")
                   .agg(F.count(F.lit(1)).alias("_n"), F.avg(F.col(value).cast("double")).alias("mean"))
                   .where(F.col("_n") == n).drop("_n"))
