"""Click-log ETL jobs: projection, filtering, rendering, canonical keys, routing
and partition placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.render import render_event, render_user_url
from eddy.functions.text import strip_affix
from eddy.operators import etl
from eddy.operators.events import with_event_time
from eddy.plans.clicks import CLICKS_CTE
from eddy.session import ensure_utc, run_dir
from eddy.sinks.batches import FolderTable, append_batch, run_of
from eddy.tables import read_table

# Strict event-time parse of page_views.access_time in DuckDB (null when unreadable).
TS_EXPR = (r"CASE WHEN regexp_full_match(access_time, "
           r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
           r"THEN try_strptime(access_time, '%Y-%m-%d %H:%M:%S') END")


def _pv(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "page_views")


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click narrowed to user, url, event time in epoch ms and a constant one."""
    pv = with_event_time(_pv(spark, data_dir), ms_col="access_ms")
    return etl.project_events(pv, "seq", "user_name", "url", "access_ms", F.lit(1).cast("bigint").alias("one"))


PROJECT_EVENTS_SQL = f"""
SELECT seq, user_name, url, epoch_ms({TS_EXPR}) AS access_ms, 1::BIGINT AS one FROM page_views
"""


def filter_user_events(spark: SparkSession, data_dir: str, name: str = "u000000042") -> DataFrame:
    """Only the clicks of one named user (exact match; pushed down to the Parquet scan)."""
    return etl.filter_events(_pv(spark, data_dir), F.col("user_name") == F.lit(name))


FILTER_USER_EVENTS_SQL = "SELECT * FROM page_views WHERE user_name = 'u000000042'"


def conditional_emit(spark: SparkSession, data_dir: str, full_user: str = "u000000042",
                     short_user: str = "u001000000") -> DataFrame:
    """The whole rendered event for one user, ``user: url`` for another, nothing for the rest."""
    pv = _pv(spark, data_dir).where(F.col("user_name").isin(full_user, short_user))
    rules = [(F.col("user_name") == full_user, render_event()),
             (F.col("user_name") == short_user, render_user_url())]
    return etl.conditional_emit(pv, rules, ["seq"])


CONDITIONAL_EMIT_SQL = """
SELECT seq, CASE WHEN user_name = 'u000000042'
                 THEN printf('WebPageAccessEvent{userName=''%s'', url=''%s'', accessTime=%s}',
                             coalesce(user_name, 'null'), coalesce(url, 'null'), coalesce(access_time, 'null'))
                 ELSE user_name || ': ' || coalesce(url, 'null') END AS out
FROM page_views WHERE user_name IN ('u000000042', 'u001000000')
"""


def render_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click rendered as the project's event text line."""
    return _pv(spark, data_dir).select("seq", render_event().alias("line"))


RENDER_CLICK_LINES_SQL = """
SELECT seq, printf('WebPageAccessEvent{userName=''%s'', url=''%s'', accessTime=%s}',
                   coalesce(user_name, 'null'), coalesce(url, 'null'), coalesce(access_time, 'null')) AS line
FROM page_views
"""


def clean_key_affixes(spark: SparkSession, data_dir: str, affix: str = "/") -> DataFrame:
    """URL keys with one copy of ``affix`` removed from each end."""
    pv = _pv(spark, data_dir).select("seq", "url")
    return etl.clean_key(pv, "url", affix, "clean_url")


CLEAN_KEY_AFFIXES_SQL = """
WITH a AS (SELECT seq, url, CASE WHEN starts_with(url, '/') THEN 1 ELSE 0 END AS h,
                  CASE WHEN ends_with(url, '/') THEN 1 ELSE 0 END AS t FROM page_views)
SELECT seq, url, CASE WHEN url IS NULL THEN NULL WHEN length(url) - h - t <= 0 THEN ''
                      ELSE substr(url, 1 + h, length(url) - h - t) END AS clean_url FROM a
"""


def canonical_url_counts(spark: SparkSession, data_dir: str, affix: str = "/") -> DataFrame:
    """Clicks per URL after removing one leading and one trailing slash."""
    pv = _pv(spark, data_dir).where(F.col("url").isNotNull())
    return (pv.select(strip_affix("url", affix).alias("canonical_url"))
              .groupBy("canonical_url").agg(F.count(F.lit(1)).alias("clicks")))


CANONICAL_URL_COUNTS_SQL = f"""
WITH c AS ({CLEAN_KEY_AFFIXES_SQL})
SELECT clean_url AS canonical_url, count(*) AS clicks FROM c WHERE url IS NOT NULL GROUP BY 1
"""


def normalize_event_time(spark: SparkSession, data_dir: str, on_error: str = "null", rejects: FolderTable | None = None) -> DataFrame:
    """Every click with its parsed event time and a validity flag.

    Clicks whose time text is unreadable are also written to ``rejects``, or to a folder of their own.
    """
    pv = with_event_time(_pv(spark, data_dir), on_error=on_error)
    normalized = pv.select("seq", "access_time", "ts", "ts_ms", F.col("ts").isNotNull().alias("valid"))
    own = run_dir(spark, "event_time_rejects")
    append_batch(normalized.where(~F.col("valid")).select("seq", "access_time"), rejects or FolderTable(own), 0, run_of(own))
    return normalized


NORMALIZE_EVENT_TIME_SQL = f"""
SELECT seq, access_time, {TS_EXPR} AS ts, epoch_ms({TS_EXPR}) AS ts_ms, ({TS_EXPR}) IS NOT NULL AS valid
FROM page_views
"""


def partition_by_rule(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each click placed in output partition ``seq mod n``."""
    pv = _pv(spark, data_dir).select("seq")
    return etl.place_by_key(pv, "seq", n)


PARTITION_BY_RULE_SQL = "SELECT seq, (seq % 10)::INTEGER AS partition_id FROM page_views"


def key_distribution(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Skew report: rows and distinct users per partition when clicks are hashed by user."""
    return etl.key_distribution(_pv(spark, data_dir).select("user_name"), "user_name", n)


def merge_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log and the bus frames interleaved as (origin, key, ts), duplicates kept."""
    ensure_utc(spark)
    pv = read_table(spark, data_dir, "page_views")
    frames = read_table(spark, data_dir, "view_frames")
    return etl.merge_streams(
        pv, frames,
        [F.lit("page_views"), F.col("user_name"), F.col("arrival_ts")],
        [F.lit("view_frames"), F.col("key").cast("string"), F.col("timestamp")],
        ["origin", "key", "ts"])


MERGE_STREAMS_SQL = """
SELECT 'page_views' AS origin, user_name AS key, arrival_ts AS ts FROM page_views
UNION ALL
SELECT 'view_frames', decode(key), "timestamp" FROM view_frames
"""


def stream_sql_view(spark: SparkSession, data_dir: str, view: str = "clicks_view",
                    sql: str = "SELECT url, count(*) AS clicks FROM clicks_view GROUP BY url") -> DataFrame:
    """Register the clicks under a view name and answer the caller's SQL over it."""
    _pv(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(sql)


STREAM_SQL_VIEW_SQL = "SELECT url, count(*) AS clicks FROM page_views GROUP BY url"


def route_outputs(spark: SparkSession, data_dir: str, late_after: str = "5 seconds",
                  out_dir: str | None = None) -> DataFrame:
    """Route each click to exactly one of main, late or bad and write each route as its own output.

    bad: unreadable event time; late: arrived more than ``late_after`` after
    its event time; main: the rest.  One pass writes all three (one folder per
    route); the returned rows are read back from what was written.
    """
    from eddy.operators.events import to_millis
    pv = with_event_time(_pv(spark, data_dir))
    delay = to_millis(late_after)
    routed = etl.route(pv, [("bad", F.col("ts").isNull()),
                            ("late", F.unix_micros("arrival_ts") - F.col("ts_ms") * 1000 > delay * 1000)], "main")
    target = out_dir or run_dir(spark, "route_outputs")
    routed = routed.drop("ts", "ts_ms")
    routed.write.mode("errorifexists").partitionBy("route").parquet(target)
    back = spark.read.schema(routed.schema).parquet(target)
    return back.select("seq", "route", "user_name")


ROUTE_OUTPUTS_SQL = f"""
WITH t AS (SELECT seq, user_name, arrival_ts, {TS_EXPR} AS ts FROM page_views)
SELECT seq, CASE WHEN ts IS NULL THEN 'bad'
                 WHEN epoch_us(arrival_ts) - epoch_ms(ts) * 1000 > 5000000 THEN 'late' ELSE 'main' END AS route,
       user_name FROM t
"""


def click_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw click log as a typed click table and a quarantine table.

    Rows whose event time is readable go to ``<out>/clicks``; the others go to
    ``<out>/quarantine`` with their seq and raw time text.  One scan feeds
    both (a single partitioned write), and the result is the click table
    read back.
    """
    pv = with_event_time(_pv(spark, data_dir))
    target = out_dir or run_dir(spark, "click_log_ingest")
    staged = pv.withColumn("status", F.when(F.col("ts").isNotNull(), "clicks").otherwise("quarantine"))
    staged.write.mode("errorifexists").partitionBy("status").parquet(f"{target}/landing")
    landed = spark.read.schema(staged.schema).parquet(f"{target}/landing")
    return (landed.where(F.col("status") == "clicks")
                  .select("seq", "user_name", "url", "ts", "ts_ms", "arrival_ts"))


def ingest_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantine table of a ``click_log_ingest`` run: seq and raw time text."""
    landed = spark.read.parquet(f"{out_dir}/landing")
    return landed.where(F.col("status") == "quarantine").select("seq", "access_time")


CLICK_LOG_INGEST_SQL = f"""
WITH {CLICKS_CTE}
SELECT seq, user_name, url, ts, ts_ms, arrival_ts FROM clicks
"""
