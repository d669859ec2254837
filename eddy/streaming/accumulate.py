"""A caller's accumulator over the windows or sessions of a stream.

Every Arrow batch is folded into accumulators on its own, so no task gathers a
user's clicks.  Accumulators of one window, or of one visit, are then merged with
those that the micro-batches before left open.  The closed ones give their results,
the others are carried on.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddy.operators.custom import Accumulator, map_sorted_groups
from eddy.operators.events import to_millis
from eddy.operators.windows import assign_windows
from eddy.session import ship_package
from eddy.sinks.batches import FolderTable, append_batch, run_of
from eddy.streaming.carried import Carried
from eddy.streaming.runner import run_until_caught_up


def _partial(agg: Accumulator, key: str, gap: int | None, size: int):
    """Fold the rows of each Arrow batch: one accumulator per window, or per stretch of clicks without a gap."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found: list[list] = []
            by_window: dict[tuple, list] = {}
            last = None
            rows = pdf if gap is None else pdf.sort_values([key, "ts_ms"], kind="stable")
            for rec in rows.to_dict("records"):
                if gap is None:
                    last = by_window.get((rec[key], rec["_ws"]))
                elif last is not None and (last[0] != rec[key] or rec["ts_ms"] - last[2] >= gap):
                    last = None
                if last is None:
                    start = rec["ts_ms"] if gap is not None else rec["_ws"]
                    last = [rec[key], start, start + size, agg.create()]
                    found.append(last)
                    by_window[rec[key], start] = last
                if gap is not None:
                    last[2] = rec["ts_ms"]
                last[3] = agg.add(last[3], rec)
            yield pd.DataFrame([(*f[:3], pickle.dumps(f[3])) for f in found], columns=[key, "start_ms", "end_ms", "acc"], dtype=object)

    return run


def run_accumulated(clicks: DataFrame, key: str, agg: Accumulator, cols: list[str], out: str, checkpoint: str, *,
                    size: int | str | None = None, slide: int | str | None = None, gap: int | str | None = None,
                    delay: int | str = "5 seconds") -> None:
    """Aggregate each key's windows (``size``, ``slide``) or sessions (``gap``) with the caller's accumulator.

    Writes the key, ``start_ms``, ``end_ms`` and the accumulator's result once for each window or
    session, when the newest click so far, less ``delay``, shows that no further click can belong
    to it.  A session ends with its last click, and a click at least ``gap`` later starts the next.
    Clicks that are later than ``delay`` allows are left out.  ``add`` and ``merge`` must give the
    same result in any order.  Keys must not be null.
    """
    if (size is None) == (gap is None):
        raise ValueError("give either the size of windows or the gap between sessions")
    spark, run = clicks.sparkSession, run_of(checkpoint)
    ship_package(spark)
    late_ms, gap_ms = to_millis(delay), None if gap is None else to_millis(gap)
    size_ms = 0 if size is None else to_millis(size)
    schema = f"{key} {clicks.schema[key].dataType.simpleString()}, start_ms bigint, end_ms bigint"
    pieces = f"{schema}, acc binary"
    open_, newest = Carried(spark, f"{out}/_open", checkpoint, pieces), Carried(spark, f"{out}/_newest", checkpoint, "ts_ms bigint")

    def merge(k: tuple, rows: pd.DataFrame):
        done, now = [], None
        for start, end, blob in zip(rows["start_ms"], rows["end_ms"], rows["acc"]):
            if now is not None and (gap_ms is None or start - now[1] < gap_ms):
                now = [now[0], max(now[1], end), agg.merge(now[2], pickle.loads(blob))]
            else:
                if now is not None:
                    done.append(now)
                now = [start, end, pickle.loads(blob)]
        return [(k[0], int(start), int(end), pickle.dumps(acc)) for start, end, acc in [*done, now]]

    def results(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(k, start, end, *agg.result(pickle.loads(acc))) for k, start, end, acc in pdf.itertuples(index=False, name=None)]
            yield pd.DataFrame(rows, columns=result.fieldNames(), dtype=object)

    result = StructType.fromDDL(f"{schema}, {agg.result_schema}")

    def step(batch: DataFrame, batch_id: int) -> None:
        seen = newest.before(batch_id).agg(F.max("ts_ms")).first()[0]
        now = max((t for t in (seen, batch.agg(F.max("ts_ms")).first()[0]) if t is not None), default=None)
        rows = batch.select(*dict.fromkeys([key, "ts_ms", *cols]))
        closes = F.col("ts_ms")
        if gap_ms is None:
            rows, closes = assign_windows(rows, size, slide, "ts_ms", out="_ws"), F.col("_ws") + size_ms
        if seen is not None:
            rows = rows.where(closes > seen - late_ms)
        parts = open_.before(batch_id).unionByName(rows.mapInPandas(_partial(agg, key, gap_ms, size_ms), pieces))
        by = [key] if gap_ms is not None else [key, "start_ms"]
        merged = map_sorted_groups(parts, by, ["start_ms"], merge, pieces).persist()
        closed = F.lit(False) if now is None else F.col("end_ms") + (gap_ms or 0) <= now - late_ms
        append_batch(merged.where(closed).mapInPandas(results, result), FolderTable(f"{out}/closed"), batch_id, run)
        open_.save(merged.where(~closed), batch_id)
        newest.save(spark.range(1).select(F.lit(now).cast("bigint").alias("ts_ms")), batch_id)
        merged.unpersist()

    run_until_caught_up(clicks, checkpoint, "append", for_each_batch=step)
