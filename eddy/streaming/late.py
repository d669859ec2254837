"""Clicks that miss their window, set aside while the stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.events import split_valid, to_millis, with_event_time
from eddy.operators.running import previous_max
from eddy.sinks.batches import FolderTable, append_batch, run_of
from eddy.streaming.carried import Carried
from eddy.streaming.runner import run_until_caught_up


def run_late_clicks(page_views: DataFrame, out: str, checkpoint: str, size: int | str = "10 seconds",
                    delay: int | str = "5 seconds") -> None:
    """Part the click log into three tables below ``out``: ``on_time``, ``late`` and ``unreadable``.

    A click is late if its window of ``size`` had ended when the newest click before it in ``seq``
    order, less ``delay``, was read.  That newest time is carried from batch to batch, so the parts do
    not depend on how the log is cut into micro-batches.  The stream must deliver ranges of
    ``seq`` in order.  Late clicks have ``late_seconds``, the whole seconds since their window's end.
    """
    spark, run = page_views.sparkSession, run_of(checkpoint)
    newest = Carried(spark, f"{out}/_newest", checkpoint, "ts_ms bigint")
    size_ms, delay_ms = to_millis(size), to_millis(delay)

    def step(batch: DataFrame, batch_id: int) -> None:
        typed = with_event_time(batch).persist()
        try:
            readable, unreadable = split_valid(typed)
            # First, since one job caches the batch here; previous_max reads it in two at once, which would each parse it.
            append_batch(unreadable.select(*batch.columns), FolderTable(f"{out}/unreadable"), batch_id, run)
            seen = newest.before(batch_id).agg(F.max("ts_ms")).first()[0]
            start = F.col("ts_ms") - F.pmod("ts_ms", F.lit(size_ms))
            behind = F.greatest("_before", F.lit(seen).cast("bigint")) - delay_ms - start - size_ms
            flagged = previous_max(readable, "ts_ms", "_before").select(
                "seq", "user_name", "url", "ts", F.timestamp_millis(start).alias("window_start"), behind.alias("_behind")).persist()
            late = F.coalesce(F.col("_behind") >= 0, F.lit(False))
            append_batch(flagged.where(late).withColumn("late_seconds", F.floor(F.col("_behind") / 1000)).drop("_behind"),
                         FolderTable(f"{out}/late"), batch_id, run)
            append_batch(flagged.where(~late).drop("_behind"), FolderTable(f"{out}/on_time"), batch_id, run)
            newest.save(readable.agg(F.greatest(F.max("ts_ms"), F.lit(seen).cast("bigint")).alias("ts_ms")), batch_id)
            flagged.unpersist()
        finally:
            typed.unpersist()

    run_until_caught_up(page_views, checkpoint, "append", for_each_batch=step)
