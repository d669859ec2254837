"""Plain-text folders and replayable event folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every text file under ``folder``: path (relative), line_no, line."""
    return number_lines(_lines(spark.read, folder), folder)


def text_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """The lines of text files under ``folder`` as a stream, for ``number_lines`` inside ``foreachBatch``.

    A file is read once, in a single micro-batch, so it must be complete when it appears.
    """
    return _lines(spark.readStream.option("maxFilesPerTrigger", str(files_per_batch)), folder)


def _lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    return reader.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder).select(
        F.col("value").alias("line"), _decoded(F.col("_metadata.file_path")).alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"))


def number_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Give the lines of whole files their relative path and line number.

    Line numbers are exact without reading a file in one task: Spark reads
    each file split in order, so a line's number is its rank inside its split
    plus the line counts of the file's earlier splits (a small per-split
    summary), where a split is identified by its start offset in the file.
    """
    raw = lines.withColumn("_pos", F.monotonically_increasing_id())
    local = raw.withColumn("_rk", F.row_number().over(Window.partitionBy("_file", "_block").orderBy("_pos")))
    per_block = local.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("_file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = local.join(offsets, on=["_file", "_block"])
    base = folder.rstrip("/")
    rel = F.regexp_replace(F.regexp_replace("_file", r"^file:(//)?", ""), "^" + _regex_quote(_strip_scheme(base)) + "/", "")
    return numbered.select(rel.alias("path"), (F.col("_off") + F.col("_rk")).cast("bigint").alias("line_no"), "line")


def _decoded(path: Column) -> Column:
    """A file path without percent-encoding; a plus sign stays one."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _strip_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def _regex_quote(s: str) -> str:
    import re
    return re.escape(s)


def event_replay(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A stored event folder as a stream: fixed schema, at most ``files_per_batch`` files per micro-batch.

    Run it with ``trigger(availableNow=True)`` to process everything present
    and stop; the query's checkpoint records which files were consumed.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch))
            .parquet(folder))
