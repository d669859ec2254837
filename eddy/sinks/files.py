"""Text-line export into hourly folders of size-capped UTF-8 files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.session import tasks_for

BUCKET_FORMAT = "yyyy-MM-dd--HH"
#: Lines that a task sorts when it matches them, about.
TASK_LINES = 1_000_000
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def many_open_files(spark: SparkSession, files: int = 200) -> Iterator[None]:
    """Inside, a task that writes to several folders keeps up to ``files`` files open instead of sorting its rows by folder first."""
    before = spark.conf.get(_OPEN_FILES, None)
    spark.conf.set(_OPEN_FILES, str(files))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES)
        else:
            spark.conf.set(_OPEN_FILES, before)


def hour_bucket(ts: str | Column, fmt: str = BUCKET_FORMAT) -> Column:
    """The UTC hour of ``ts`` as a folder name such as ``2024-03-11--07``."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, fmt)


def write_rolling_lines(df: DataFrame, path: str, line: str = "line", bucket: str = "bucket",
                        max_records: int = 1_000_000) -> None:
    """Write ``line`` as UTF-8 text, one folder per ``bucket``, at most ``max_records`` per file.

    Files become visible only when the job commits (Spark's file commit
    protocol), so readers never see half-written parts.  A value that itself
    holds a line feed reads back as several lines.
    """
    with many_open_files(df.sparkSession):
        (df.select(line, bucket).write.mode("errorifexists").partitionBy(bucket)
           .option("maxRecordsPerFile", str(max_records)).option("encoding", "UTF-8").text(path))


def read_rolling_lines(spark: SparkSession, path: str, bucket: str = "bucket") -> DataFrame:
    """Lines of finished files below bucket folders, with their bucket and file name."""
    raw = spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    return raw.withColumn(bucket, F.regexp_extract("file", rf"/{bucket}=([^/]+)/", 1))


def match_back(source: DataFrame, written: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """Give written rows the ids of the source rows they came from.

    Rows are matched on their content (``keys``); identical rows are interchangeable, so as
    many source rows are taken as were written, and written rows beyond them get no id.  Both
    sides are shuffled once, together.
    """
    tasks = tasks_for(source.sparkSession, 2 * source.count(), TASK_LINES)
    both = source.select(id_col, *keys, F.lit(False).alias("_written")).unionByName(
        written.select(*keys, F.lit(True).alias("_written")), allowMissingColumns=True)
    alike = Window.partitionBy(*keys).orderBy("_written", id_col)
    whole = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (both.repartition(tasks, *keys) if tasks else both).select(
        id_col, *keys, "_written", F.row_number().over(alike).alias("_rk"),
        F.count_if("_written").over(whole).alias("_copies"), F.count_if(~F.col("_written")).over(whole).alias("_sources"))
    taken = F.when(F.col("_written"), F.col("_rk") > 2 * F.col("_sources")).otherwise(F.col("_rk") <= F.col("_copies"))
    return ranked.where(taken).select(id_col, *keys)
