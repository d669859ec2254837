"""Table layout: fixed schemas of the raw inputs and a reader for a folder of tables.

Every raw input is read with a declared schema (no inference), so a job fails
fast on a changed feed instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGE_VIEWS_SCHEMA = "seq bigint, user_name string, url string, access_time string, arrival_ts timestamp"
VIEW_FRAMES_SCHEMA = ("topic string, partition int, offset bigint, key binary, value binary, "
                      "timestamp timestamp")
TEXT_LINES_SCHEMA = "line_id bigint, path string, line_no bigint, line string"
CHANGE_LOG_SCHEMA = "seq bigint, topic string, op string, before string, after string, ts_ms bigint"
CONTROL_UPDATES_SCHEMA = "seq bigint, cfg_key string, cfg_value bigint, updated_at timestamp"

SCHEMAS = {
    "page_views": PAGE_VIEWS_SCHEMA,
    "view_frames": VIEW_FRAMES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "change_log": CHANGE_LOG_SCHEMA,
    "control_updates": CONTROL_UPDATES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its fixed schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a folder (or file) of Parquet rows of table ``name`` as a stream with its fixed schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)
