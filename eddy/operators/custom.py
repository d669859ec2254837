"""Hosts for a caller's own functions: scalar maps and filters, table functions,
keyed folds, window accumulators, whole-window functions and per-task resources.

All of them hand Python whole Arrow batches (pandas) rather than single rows,
and none of them gathers an unbounded group in one task unless the caller's
semantics require every row of a group at once (``window_apply``).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddy.operators.events import to_millis
from eddy.operators.windows import END, START, assign_windows
from eddy.session import ship_package

_BLOCK = "_fold_block"


def _same_key(pdf: pd.DataFrame, keys: list[str], values: tuple) -> pd.Series:
    mask = pd.Series(True, index=pdf.index)
    for k, v in zip(keys, values):
        mask &= pdf[k].isna() if pd.isna(v) else (pdf[k] == v)
    return mask


def _group_starts(pdf: pd.DataFrame, keys: list[str], before: pd.DataFrame | None = None) -> np.ndarray:
    """Which rows, sorted by ``keys``, begin a new group; ``before`` is the row ahead of them, if there is one."""
    rows = pdf[keys] if before is None else pd.concat([before[keys], pdf[keys]], ignore_index=True)
    new = np.zeros(len(rows), dtype=bool)
    new[:1] = True
    for k in keys:
        missing, values = rows[k].isna().to_numpy(), rows[k].to_numpy()
        new[1:] |= (values[1:] != values[:-1]) & ~(missing[1:] & missing[:-1])
    return new if before is None else new[1:]


def map_whole_groups(df: DataFrame, keys: list[str], order: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: str | StructType, tasks: int | None = None) -> DataFrame:
    """Call ``fn(rows)`` for stretches of rows that hold whole groups of ``keys``, sorted by keys and ``order``.

    Rows are hash-partitioned by the keys and sorted inside each partition, and
    one Python worker walks its partition batch by batch, holding back only the
    group that straddles two Arrow batches.  ``tasks`` is the number of partitions, by
    default the session's.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = tuple(pdf[k].iloc[-1] for k in keys)
            tail = _same_key(pdf, keys, last)
            pending = pdf[tail]
            if not tail.all():
                yield fn(pdf[~tail])
        if pending is not None and not pending.empty:
            yield fn(pending)

    spread = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    return spread.sortWithinPartitions(*keys, *order).mapInPandas(run, schema)


def map_sorted_groups(df: DataFrame, keys: list[str], order: list[str],
                      fn: Callable[[tuple, Any], Iterable[tuple]], schema: str, as_lists: bool = False) -> DataFrame:
    """Call ``fn(key_values, rows)`` once per group of ``keys``, rows sorted by ``order``.

    ``rows`` is a DataFrame, or with ``as_lists`` a dict of the columns as lists.  Making a
    DataFrame takes far longer than a few rows' worth of work, so lists suit many small groups.
    """
    out_schema = StructType.fromDDL(schema)
    names = out_schema.fieldNames()

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        starts = np.flatnonzero(_group_starts(pdf, keys))
        heads = pdf[keys].iloc[starts]
        heads = zip(*(heads[k].astype(object).where(heads[k].notna(), None).tolist() for k in keys))
        columns = {c: pdf[c].tolist() for c in pdf} if as_lists else {}
        rows: list[tuple] = []
        for k, start, end in zip(heads, starts.tolist(), [*starts[1:].tolist(), len(pdf)]):
            rows.extend(fn(k, {c: v[start:end] for c, v in columns.items()} if as_lists else pdf.iloc[start:end]))
        return pd.DataFrame(rows, columns=names, dtype=object)

    return map_whole_groups(df, keys, order, emit, out_schema)


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], cols: list[str], return_type: str,
                 name: str) -> DataFrame:
    """Add ``name`` = ``fn(*cols)`` computed on pandas Series (Arrow batches)."""
    ship_package(df.sparkSession)
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def apply_filter(df: DataFrame, fn: Callable[..., pd.Series], cols: list[str]) -> DataFrame:
    """Keep rows where the caller's vectorised predicate is true."""
    ship_package(df.sparkSession)
    udf = F.pandas_udf(fn, "boolean")
    return df.where(udf(*[F.col(c) for c in cols]))


def apply_table_fn(df: DataFrame, fn: Callable[[dict[str, Any]], Iterable[tuple]], schema: str,
                   cols: list[str] | None = None) -> DataFrame:
    """Zero or more output rows per input row from ``fn(row_dict)``, batch by batch."""
    ship_package(df.sparkSession)
    src = df.select(*cols) if cols else df
    out_schema = StructType.fromDDL(schema)
    names = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [out for rec in pdf.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame.from_records(rows, columns=names)

    return src.mapInPandas(run, out_schema)


def keyed_fold(df: DataFrame, key: str, value_cols: list[str], fn: Callable[[tuple, tuple], tuple],
               schema: str, order: str = "seq", block_size: int = 1 << 18) -> DataFrame:
    """Fold each key's rows in ``order`` with the caller's binary function, emitting every step.

    ``fn(acc, value) -> acc`` works on tuples of ``value_cols`` and must be
    associative (as any parallel reduce).  A task walks its keys row by row and
    holds one accumulator.  Only keys with more than ``block_size`` rows are cut
    into blocks of ``order``: each block is folded on its own, and block totals
    are folded in block order to give each block's starting value, so that one
    key's rows spread over many tasks.

    Output: ``key, order`` and the folded fields named by ``schema``
    (a DDL string of the accumulator fields, in ``value_cols`` order).
    """
    ship_package(df.sparkSession)
    key_type = df.schema[key].dataType.simpleString()
    order_type = df.schema[order].dataType.simpleString()
    names = StructType.fromDDL(schema).fieldNames()
    # At most one key per ``block_size`` rows of input is large.
    large = (df.groupBy(F.col(key).alias("_key")).count().where(F.col("count") > block_size)
             .select("_key", F.lit(True).alias("_large")))
    block = F.when(F.col("_large"), F.floor(F.col(order) / F.lit(block_size)).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    blocked = (df.select(key, order, *value_cols).join(F.broadcast(large), F.col(key).eqNullSafe(F.col("_key")), "left")
               .withColumn(_BLOCK, block).drop("_key"))

    def fold(values, start):
        acc = start
        for v in values:
            acc = v if acc is None else fn(acc, v)
        return acc

    def block_total(k: tuple, rows: pd.DataFrame):
        total = fold(rows[value_cols].itertuples(index=False, name=None), None)
        return [(k[0], k[1], pickle.dumps(total))]

    totals = map_sorted_groups(blocked.where("_large").drop("_large"), [key, _BLOCK], [order], block_total,
                               f"{key} {key_type}, {_BLOCK} bigint, _acc binary")

    def carries(k: tuple, rows: dict[str, list]):
        acc, out = None, []
        for blk, blob in zip(rows[_BLOCK], rows["_acc"]):
            out.append((k[0], blk, pickle.dumps(acc)))
            acc = fold([pickle.loads(blob)], acc)
        return out

    starts = map_sorted_groups(totals, [key], [_BLOCK], carries,
                               f"{key} {key_type}, {_BLOCK} bigint, _start binary", as_lists=True)

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for new, start, v in zip(_group_starts(pdf, [key, _BLOCK], before).tolist(), pdf["_start"],
                                     pdf[value_cols].itertuples(index=False, name=None)):
                if new:
                    acc = None if start is None else pickle.loads(start)
                acc = v if acc is None else fn(acc, v)
                out.append(acc)
            before = pdf.iloc[-1:]
            yield pd.concat([pdf[[key, order]], pd.DataFrame(out, columns=names, dtype=object)], axis=1)

    starts = starts.select(F.col(key).alias("_key"), F.col(_BLOCK).alias("_block"), "_start")
    joined = (blocked.drop("_large").join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col(_BLOCK) == F.col("_block")), "left")
              .drop("_key", "_block"))
    return joined.repartition(key, _BLOCK).sortWithinPartitions(key, _BLOCK, order).mapInPandas(
        steps, f"{key} {key_type}, {order} {order_type}, {schema}")


class Accumulator:
    """A caller's window aggregate: ``create() -> acc``, ``add(acc, row) -> acc``,
    ``merge(a, b) -> acc`` and ``result(acc) -> tuple`` (fields of ``result_schema``)."""

    result_schema: str = ""

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, row: dict[str, Any]) -> Any:
        raise NotImplementedError

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def result(self, acc: Any) -> tuple:
        raise NotImplementedError


def window_aggregate(df: DataFrame, key: str, size: int | str, slide: int | str | None,
                     agg: Accumulator, cols: list[str], ms_col: str = "ts_ms") -> DataFrame:
    """Aggregate each (window, key) with the caller's accumulator.

    Map side: every Arrow batch of a task is folded into one accumulator per
    (window, key) (``create`` + ``add``).  Reduce side: the partial accumulators of a group
    are combined with ``merge`` and finished with ``result``.  A group's
    reduce input is one small accumulator per task, whatever the key's size.
    """
    ship_package(df.sparkSession)
    size_ms = to_millis(size)
    key_type = df.schema[key].dataType.simpleString()
    windowed = assign_windows(df.select(key, ms_col, *cols), size, slide, ms_col, out="_ws")

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One accumulator per (window, key) and Arrow batch: bounded memory per task.
        for pdf in batches:
            accs: dict[tuple, Any] = {}
            names = list(pdf)
            for values in zip(*(pdf[c].tolist() for c in names)):
                rec = dict(zip(names, values))
                k = (rec["_ws"], rec[key])
                acc = accs.get(k)
                accs[k] = agg.add(agg.create() if acc is None else acc, rec)
            yield pd.DataFrame({"_ws": pd.Series([k[0] for k in accs], dtype="int64"),
                                key: pd.Series([k[1] for k in accs], dtype=object),
                                "_acc": pd.Series([pickle.dumps(a) for a in accs.values()], dtype=object)})

    partials = windowed.mapInPandas(partial, f"_ws bigint, {key} {key_type}, _acc binary")
    result_names = StructType.fromDDL(agg.result_schema).fieldNames()

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = now = None
        for pdf in batches:
            if pdf.empty:
                continue
            done = []
            for new, start, k, blob in zip(_group_starts(pdf, ["_ws", key], before).tolist(), pdf["_ws"].tolist(), pdf[key].tolist(), pdf["_acc"]):
                acc = pickle.loads(blob)
                if not new:
                    acc = agg.merge(now[2], acc)
                elif now is not None:
                    done.append((*now[:2], *agg.result(now[2])))
                now = start, k, acc
            before = pdf.iloc[-1:]
            yield pd.DataFrame(done, columns=["_ws", key, *result_names], dtype=object)
        if now is not None:
            yield pd.DataFrame([(*now[:2], *agg.result(now[2]))], columns=["_ws", key, *result_names], dtype=object)

    merged = partials.repartition("_ws", key).sortWithinPartitions("_ws", key).mapInPandas(
        final, f"_ws bigint, {key} {key_type}, {agg.result_schema}")
    return merged.select(F.timestamp_millis("_ws").alias(START),
                         F.timestamp_millis(F.col("_ws") + F.lit(size_ms)).alias(END), key, *result_names)


def window_apply(df: DataFrame, key: str, size: int | str, slide: int | str | None,
                 fn: Callable[[Any, int, int, Any], Iterable[tuple]], schema: str,
                 cols: list[str], ms_col: str = "ts_ms", as_lists: bool = False) -> DataFrame:
    """Call ``fn(key, start_ms, end_ms, rows)`` once per (window, key) with all its rows
    (sorted by ``cols[0]``; an internal ``_ws`` column may be present); it returns
    the output rows as tuples of ``schema``.

    ``rows`` is a DataFrame, or with ``as_lists`` a dict of the columns as lists, which is many
    times faster where most windows hold a few rows.

    The function sees every row of its window at once, so a window holds one
    key's rows of one window in memory; use ``window_aggregate`` when the
    computation can be split into accumulators.
    """
    size_ms = to_millis(size)
    windowed = assign_windows(df.select(key, ms_col, *cols), size, slide, ms_col, out="_ws")

    def run(k: tuple, rows: Any):
        start = int(k[0])
        return fn(k[1], start, start + size_ms, rows)

    return map_sorted_groups(windowed, ["_ws", key], cols[:1], run, schema, as_lists)


def enrich_partitions(df: DataFrame, setup: Callable[[], Any], fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                      schema: str, teardown: Callable[[Any], None] | None = None,
                      cols: list[str] | None = None) -> DataFrame:
    """Map rows with a resource opened once per task and closed after its last batch."""
    ship_package(df.sparkSession)
    src = df.select(*cols) if cols else df

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            if teardown is not None:
                teardown(resource)

    return src.mapInPandas(run, schema)

