"""Continuous bus ingest: land each parsed click message once.

Each micro-batch drops copies inside itself, then drops messages already
landed by earlier batches.  That lookup reads only the landed ids of the
batch's own (topic, partition) pairs and offset ranges, which Parquet
filters at the scan, so its cost follows the batch, not the landed history.
Parsed rows, rejected ids and the seen ids are written per batch id
(overwritten on retry), so a restart from the checkpoint lands nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import path_exists
from eddy.sinks.batches import BATCH_COL, RUN_COL, FolderTable, append_batch, read_appended, run_of
from eddy.sources import bus
from eddy.streaming.runner import run_until_caught_up


def _seen_before(spark: SparkSession, seen: FolderTable, batch: DataFrame, batch_id: int, run: str) -> DataFrame | None:
    if not path_exists(spark, seen.path):
        return None
    # Batches of other runs count too; a retried batch must not find its own rows.
    landed = seen.read(spark).where((F.col(RUN_COL) != run) | (F.col(BATCH_COL) < batch_id))
    ranges = batch.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    conds = [(F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"])
             & F.col("offset").between(r["lo"], r["hi"]) for r in ranges.collect()]
    if not conds:
        return None
    return landed.where(reduce(lambda a, b: a | b, conds)).select(*bus.MESSAGE_ID)


def run_frame_ingest(frames: DataFrame, out_dir: str, checkpoint: str) -> None:
    spark, run = frames.sparkSession, run_of(checkpoint)
    parsed_t, rejects_t, seen_t = (FolderTable(f"{out_dir}/{n}") for n in ("clicks", "rejects", "seen"))

    def step(batch: DataFrame, batch_id: int) -> None:
        b = bus.dedupe_frames(batch).persist()
        try:
            before = _seen_before(spark, seen_t, b, batch_id, run)
            fresh = b if before is None else b.join(before, on=bus.MESSAGE_ID, how="left_anti")
            decoded = bus.decode_frames(fresh).persist()
            append_batch(bus.parsed_events(decoded), parsed_t, batch_id, run)
            append_batch(bus.rejected_frames(decoded), rejects_t, batch_id, run)
            append_batch(decoded.select(*bus.MESSAGE_ID), seen_t, batch_id, run)
            decoded.unpersist()
        finally:
            b.unpersist()

    run_until_caught_up(frames, checkpoint, "append", for_each_batch=step)


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, FolderTable(f"{out_dir}/clicks"))
