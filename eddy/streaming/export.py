"""Text lines in hourly folders of files that are finished by age, idle time or size."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.events import to_millis
from eddy.sinks.batches import BATCH_COL, RUN_COL, FolderTable, append_batch, run_of
from eddy.sinks.files import many_open_files
from eddy.streaming.carried import Carried
from eddy.streaming.runner import run_until_caught_up

#: Lines that wait for their file: bucket, micro-batch, bytes, and when they came.
WAITING = "bucket string, batch bigint, bytes bigint, at_ms bigint"


def _open_lines(out: str) -> FolderTable:
    return FolderTable(f"{out}/_open")  # readers of ``out`` skip names with an underscore


def _waiting(spark: SparkSession, out: str, checkpoint: str) -> Carried:
    return Carried(spark, f"{out}/_waiting", checkpoint, WAITING)


def _finish(spark: SparkSession, out: str, run: str, due: DataFrame, max_bytes: int) -> None:
    """Write the lines of the ``due`` pieces to files that readers see at once and whole.

    A folder of files is named for the batch that opened it, so doing this again, with the same
    pieces or more, replaces the files and repeats no line.
    """
    first = due.agg(F.min("batch")).first()[0]
    if first is None:
        return
    files = due.groupBy("bucket").agg(F.min("batch").alias("_first"), F.ceil(F.sum("bytes") / max_bytes).alias("_files"))
    lines = _open_lines(out).read(spark).where((F.col(RUN_COL) == run) & (F.col(BATCH_COL) >= first))
    pieces = due.join(files, "bucket").select("bucket", F.col("batch").alias(BATCH_COL), "_first", "_files")
    number = F.pmod(F.monotonically_increasing_id(), F.col("_files"))
    with many_open_files(spark):
        (lines.join(pieces, ["bucket", BATCH_COL]).select("line", "bucket", F.concat_ws("-", F.lit(run), "_first", number).alias("file"))
              .repartition("bucket", "file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("bucket", "file").text(out, lineSep="\n"))


def run_rolling_lines(lines: DataFrame, out: str, checkpoint: str, max_age: str = "15 minutes", max_idle: str = "5 minutes",
                      max_bytes: int = 1 << 30, clock: Callable[[], float] = time.time) -> None:
    """Write ``line`` as UTF-8 text below the folder ``bucket=...``; readers see finished files only.

    New lines wait, out of sight, until their folder's oldest waiting line is ``max_age`` old, no
    line has come for ``max_idle``, or ``max_bytes`` have gathered; then they become one file, or
    several of about ``max_bytes``.  This is looked at with every micro-batch.  What still waits
    when the stream stops is taken up by its next run, or finished by ``finish_lines``.
    """
    spark, run = lines.sparkSession, run_of(checkpoint)
    waiting = _waiting(spark, out, checkpoint)

    def step(batch: DataFrame, batch_id: int) -> None:
        now = int(clock() * 1000)
        append_batch(batch.select("bucket", "line"), _open_lines(out), batch_id, run)
        landed = _open_lines(out).read(spark).where((F.col(RUN_COL) == run) & (F.col(BATCH_COL) == batch_id))
        new = landed.groupBy("bucket").agg(F.sum(F.octet_length("line") + 1).alias("bytes"))
        pieces = waiting.before(batch_id).unionByName(new.select(
            "bucket", F.lit(batch_id).cast("bigint").alias("batch"), "bytes", F.lit(now).cast("bigint").alias("at_ms"))).persist()
        full = pieces.groupBy("bucket").agg(F.min("at_ms").alias("_old"), F.max("at_ms").alias("_new"), F.sum("bytes").alias("_all")).where(
            (F.col("_old") <= now - to_millis(max_age)) | (F.col("_new") <= now - to_millis(max_idle)) | (F.col("_all") >= max_bytes))
        _finish(spark, out, run, pieces.join(full, "bucket", "left_semi"), max_bytes)
        waiting.save(pieces.join(full, "bucket", "left_anti"), batch_id)
        pieces.unpersist()

    run_until_caught_up(lines, checkpoint, "append", for_each_batch=step)


def finish_lines(spark: SparkSession, out: str, checkpoint: str, max_bytes: int = 1 << 30) -> None:
    """Finish the files of all lines that still wait, while the stream of ``checkpoint`` is stopped."""
    waiting = _waiting(spark, out, checkpoint)
    newest = waiting.newest()
    if newest is not None:
        pieces = waiting.read(newest)
        _finish(spark, out, run_of(checkpoint), pieces, max_bytes)
        waiting.close(pieces.limit(0), newest)
