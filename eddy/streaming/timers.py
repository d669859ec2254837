"""Event-time timers on a stream: delayed and periodic page-view reports.

Clicks stay in a small open table until their reports are due.  Every micro-batch runs
the batch operators of ``eddy.operators.timers`` on the open clicks, writes the reports
that the stream's time has reached, and moves the clicks that no later report needs one by
one into a total per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators import timers
from eddy.operators.events import to_millis
from eddy.sinks.batches import FolderTable, append_batch, run_of
from eddy.sinks.tables import add_totals, totals_before
from eddy.streaming.carried import Carried
from eddy.streaming.runner import run_until_caught_up


def run_delayed_reports(clicks: DataFrame, key: str, out: str, checkpoint: str, interval: int | str = "10 seconds",
                        delay: int | str = "5 seconds") -> None:
    """``interval`` after every click, the key's clicks up to that moment (one report per distinct fire time).

    See ``run_periodic_reports`` for the output and for late clicks.
    """
    _run(clicks, key, out, checkpoint, to_millis(interval), to_millis(delay), periodic=False)


def run_periodic_reports(clicks: DataFrame, key: str, out: str, checkpoint: str, interval: int | str = "10 seconds",
                         delay: int | str = "5 seconds") -> None:
    """One pending report per key, re-armed by the first click after it fires.

    Appends key, ``fire_time`` and ``pv`` to the folder table ``out``/reports when the newest click
    is ``delay`` past the fire time.  A click that comes after the stream's time has passed it
    arms no report, but counts in the key's next one.  Without such clicks the reports equal
    those of the batch operators.
    """
    _run(clicks, key, out, checkpoint, to_millis(interval), to_millis(delay), periodic=True)


def _run(clicks: DataFrame, key: str, out: str, checkpoint: str, interval: int, delay: int, periodic: bool) -> None:
    spark, run = clicks.sparkSession, run_of(checkpoint)
    totals = f"{out}/totals/{run}"
    open_ = Carried(spark, f"{out}/open", checkpoint, f"{key} {clicks.schema[key].dataType.simpleString()}, ts_ms bigint")
    newest = Carried(spark, f"{out}/newest", checkpoint, "ts_ms bigint")
    reports = timers.periodic_reports if periodic else timers.delayed_counts

    def step(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(key, "ts_ms").persist()
        seen = newest.before(batch_id).agg(F.max("ts_ms")).first()[0]
        now = max((t for t in (seen, new.agg(F.max("ts_ms")).first()[0]) if t is not None), default=0)
        late = F.lit(False) if seen is None else F.col("ts_ms") <= seen - delay
        waiting = open_.before(batch_id).unionByName(new.where(~late)).persist()
        due = reports(waiting, key, interval).where(F.unix_millis("fire_time") <= now - delay).persist()
        if periodic:
            settled = due.groupBy(key).agg(F.max(F.unix_millis("fire_time")).alias("_until"))
            parted = waiting.join(settled, key, "left").withColumn("_done", F.coalesce(F.col("ts_ms") <= F.col("_until"), F.lit(False))).select(
                key, "ts_ms", "_done").persist()
        else:
            parted = waiting.withColumn("_done", F.col("ts_ms") <= now - delay - interval)
        late_counts = new.where(late).groupBy(key).agg(F.count(F.lit(1)).alias("_late"))
        found = due.join(totals_before(spark, totals, due, [key], f"{batch_id}"), key, "left").join(late_counts, key, "left").select(
            key, "fire_time", (F.col("pv") + F.coalesce("total", F.lit(0)) + F.coalesce("_late", F.lit(0))).alias("pv"))
        append_batch(found, FolderTable(f"{out}/reports"), batch_id, run)
        open_.save(parted.where("NOT _done").select(key, "ts_ms"), batch_id)
        newest.save(spark.range(1).select(F.lit(now).cast("bigint").alias("ts_ms")), batch_id)
        counted = parted.where("_done").select(key).unionByName(new.where(late).select(key)).groupBy(key).agg(F.count(F.lit(1)).alias("added"))
        add_totals(spark, totals, counted, [key], f"{batch_id}")
        for df in (parted, due, waiting, new):
            df.unpersist()

    run_until_caught_up(clicks, checkpoint, "append", for_each_batch=step)
