"""Jobs that run as Structured Streaming queries over the stored tables.

Each reads its table as a stream (a file glob, one micro-batch per file
group), runs until caught up, and returns the sink's content read back.
Output and checkpoint folders are new sub-folders of the session's shared
folder for every run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.render import render_event
from eddy.session import ensure_utc, run_dir
from eddy.sinks.batches import FolderTable, JdbcTable, read_appended, run_of
from eddy.sinks.files import hour_bucket, match_back, read_rolling_lines, write_rolling_lines
from eddy.streaming import cdc as scdc
from eddy.streaming import clicks as sclicks
from eddy.streaming import sinks as ssinks
from eddy.tables import PAGE_VIEWS_SCHEMA, read_stream, read_table, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored table read as a stream (the glob names the single table file)."""
    ensure_utc(spark)
    path = table_path(data_dir, name)
    return read_stream(spark, path[:-1] + "[" + path[-1] + "]", name, files_per_batch)


def streaming_user_pv_totals(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Lifetime page views per user, updated per micro-batch into an upsert table."""
    base = run_dir(spark, "user_pv_totals")
    stream = source if source is not None else table_stream(spark, data_dir, "page_views")
    sclicks.run_upserted_counts(sclicks.user_pv_totals(stream), ["user_name"], f"{base}/out", f"{base}/ck")
    return sclicks.read_upserted(spark, f"{base}/out", "user_name string, pv bigint", f"{base}/ck")


def streaming_cdc_class_counts(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Class head-counts maintained continuously over the change log stream."""
    base = run_dir(spark, "class_counts")
    stream = source if source is not None else table_stream(spark, data_dir, "change_log")
    scdc.run_class_counts(stream, f"{base}/state", f"{base}/ck")
    return scdc.read_class_counts(spark, f"{base}/state").select("class_id", "school_id", "students")


def count_and_audit(spark: SparkSession, data_dir: str, audit: JdbcTable | FolderTable | None = None) -> DataFrame:
    """Running page views per user while appending one audit row per visit.

    ``audit`` is the database table (JDBC) to append to; without one the
    audit rows go to a folder-backed table beside the run.
    """
    base = run_dir(spark, "count_and_audit")
    target = audit or FolderTable(f"{base}/audit")
    stream = table_stream(spark, data_dir, "page_views")
    ssinks.run_count_and_audit(stream, target, f"{base}/visits", f"{base}/totals", f"{base}/ck")
    return read_appended(spark, FolderTable(f"{base}/visits")).select("seq", "user_name", "visits")


def jdbc_click_append(spark: SparkSession, data_dir: str, target: JdbcTable | FolderTable | None = None) -> DataFrame:
    """Append one (user_name, url) row per click to a relational table, retry-safe per batch.

    Pass a ``JdbcTable`` with the caller's connection settings; without one
    the rows go to a folder-backed table beside the run.  Returns the rows the
    job added, read back from the target.
    """
    base = run_dir(spark, "click_append")
    tgt = target or FolderTable(f"{base}/table")
    stream = table_stream(spark, data_dir, "page_views").select("user_name", "url")
    ssinks.run_appends(stream, tgt, f"{base}/ck")
    return read_appended(spark, tgt, run_of(f"{base}/ck")).select("user_name", "url")


def table_append(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append the click stream to a catalog table (created when absent) and read it back."""
    base = run_dir(spark, "table_append")
    name = table or f"click_archive_{uuid.uuid4().hex[:12]}"
    stream = table_stream(spark, data_dir, "page_views")
    ssinks.run_table_append(stream, name, PAGE_VIEWS_SCHEMA, f"{base}/table", f"{base}/ck")
    return spark.table(name).select("seq", "user_name", "url", "access_time", "arrival_ts")


def rolling_file_export(spark: SparkSession, data_dir: str, max_records: int = 100_000,
                        out_dir: str | None = None) -> DataFrame:
    """Every click as a text line in hourly (arrival time) folders of size-capped UTF-8 files.

    Returns the lines read back from the files with their bucket folder; seq
    is recovered by matching lines to source rows.
    """
    ensure_utc(spark)
    pv = read_table(spark, data_dir, "page_views")
    lines = pv.select("seq", hour_bucket("arrival_ts").alias("bucket"), render_event().alias("line"))
    target = out_dir or run_dir(spark, "rolling_export")
    write_rolling_lines(lines, target, max_records=max_records)
    back = read_rolling_lines(spark, target)
    return match_back(lines, back, "seq", ["bucket", "line"]).select("seq", "bucket", "line")


ROLLING_FILE_EXPORT_SQL = """
SELECT seq, strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket,
       printf('WebPageAccessEvent{userName=''%s'', url=''%s'', accessTime=%s}',
              coalesce(user_name, 'null'), coalesce(url, 'null'), coalesce(access_time, 'null')) AS line
FROM page_views
"""

STREAMING_USER_PV_TOTALS_SQL = """
SELECT user_name, count(*) AS pv FROM page_views WHERE user_name IS NOT NULL GROUP BY user_name
"""

COUNT_AND_AUDIT_SQL = """
SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visits
FROM page_views WHERE user_name IS NOT NULL
"""

JDBC_CLICK_APPEND_SQL = "SELECT user_name, url FROM page_views"

TABLE_APPEND_SQL = "SELECT seq, user_name, url, access_time, arrival_ts FROM page_views"
