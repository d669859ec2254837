"""Per-key state on a stream: follow-up callbacks, count windows and caller folds.

Rows of one key are processed in ``seq`` order inside each micro-batch; the
stream must deliver seq ranges in order (as a log read front to back does).
State lives in Spark's state store and is checkpointed with the query.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from eddy.operators.events import to_millis
from eddy.session import ship_package


def followups(clicks: DataFrame, key: str, delay: int | str = "10 seconds",
              watermark_delay: str = "5 seconds") -> DataFrame:
    """One callback per (key, event time + delay), emitted once the watermark passes the event time.

    Grouping by the watermarked event time itself (fire time is a fixed shift
    of it) keeps this a native streaming aggregate in append mode.
    """
    d = to_millis(delay)
    agg = (clicks.withWatermark("ts", watermark_delay).groupBy(key, "ts")
                 .agg(F.count(F.lit(1)).alias("triggers")))
    return agg.select(key, F.timestamp_millis(F.unix_millis("ts") + F.lit(d)).alias("fire_time"), "triggers")


def count_window_mean(rows: DataFrame, key: str, value: str, n: int, order: str = "seq") -> DataFrame:
    """Mean of ``value`` over each run of ``n`` consecutive rows of a key, emitted when the run completes."""
    ship_package(rows.sparkSession)
    key_type = rows.schema[key].dataType.simpleString()

    def step(keys: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        count, total, group_no = state.get if state.exists else (0, 0.0, 0)
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order)
        out_g, out_m = [], []
        for v in pdf[value]:
            count += 1
            total += float(v)
            if count == n:
                out_g.append(group_no)
                out_m.append(total / n)
                count, total, group_no = 0, 0.0, group_no + 1
        state.update((count, total, group_no))
        if out_g:
            yield pd.DataFrame({key: [keys[0]] * len(out_g), "group_no": out_g, "mean": out_m})

    return rows.select(key, order, value).groupBy(key).applyInPandasWithState(
        step, f"{key} {key_type}, group_no bigint, mean double", "count bigint, total double, group_no bigint",
        "append", GroupStateTimeout.NoTimeout)


def keyed_fold(rows: DataFrame, key: str, value_cols: list[str], fn: Callable[[tuple, tuple], tuple],
               schema: str, order: str = "seq") -> DataFrame:
    """Fold each key's rows with the caller's binary function, emitting every step (state: the accumulator)."""
    ship_package(rows.sparkSession)
    key_type = rows.schema[key].dataType.simpleString()
    order_type = rows.schema[order].dataType.simpleString()
    names = StructType.fromDDL(schema).fieldNames()

    def step(keys: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        acc = pickle.loads(state.get[0]) if state.exists else None
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order)
        out = []
        for o, v in zip(pdf[order], pdf[value_cols].itertuples(index=False, name=None)):
            acc = v if acc is None else fn(acc, v)
            out.append((keys[0], o, *acc))
        state.update((pickle.dumps(acc),))
        if out:
            yield pd.DataFrame.from_records(out, columns=[key, order, *names])

    return rows.select(key, order, *value_cols).groupBy(key).applyInPandasWithState(
        step, f"{key} {key_type}, {order} {order_type}, {schema}", "acc binary", "append",
        GroupStateTimeout.NoTimeout)
