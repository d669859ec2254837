"""How visitors move through the site, and the corrections that late clicks bring to published reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.events import clicks, to_millis, with_event_time
from eddy.operators.scan import Running, running
from eddy.plans.clicks import CLICKS_CTE
from eddy.session import ensure_utc, run_dir
from eddy.sinks.batches import FolderTable, append_batch
from eddy.sinks.tables import merge_latest, read_current
from eddy.sources import bus
from eddy.tables import read_table

BLOCK_MS = 3_600_000
HOUR_MS = 3_600_000


def _clicks(spark: SparkSession, data_dir: str, *required: str) -> DataFrame:
    ensure_utc(spark)
    return clicks(read_table(spark, data_dir, "page_views"), required=required)


def page_transitions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """How often a visitor's next click after one page is on another, within ``gap``, and after how long.

    Repeated deliveries of a click count once, at their lowest seq.
    """
    once = (_clicks(spark, data_dir, "user_name", "url").groupBy("user_name", "url", "ts_ms")
            .agg(F.min("seq").alias("seq")))
    steps = running(once, ["user_name"], ["ts_ms", "seq"], [Running("_p", "max", F.struct("ts_ms", "seq", "url"))],
                    BLOCK_MS, inclusive=False)
    took = F.col("ts_ms") - F.col("_p.ts_ms")
    return (steps.where(took < to_millis(gap)).groupBy(F.col("_p.url").alias("from_url"), F.col("url").alias("to_url"))
                 .agg(F.count(F.lit(1)).alias("transitions"), (F.avg(took) / 1000).alias("mean_seconds")))


PAGE_TRANSITIONS_SQL = f"""
WITH {CLICKS_CTE},
o AS (SELECT user_name, url, ts_ms, min(seq) AS seq FROM clicks
      WHERE user_name IS NOT NULL AND url IS NOT NULL GROUP BY ALL),
n AS (SELECT url AS from_url, lead(url) OVER w AS to_url, lead(ts_ms) OVER w - ts_ms AS took FROM o
      WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq))
SELECT from_url, to_url, count(*) AS transitions, avg(took) / 1000 AS mean_seconds FROM n
WHERE took < 1800000 GROUP BY ALL
"""


def checkout_funnel(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Per hour, the visitors who reach the home page, then an item, then the checkout in one session.

    A session starts at a click at least ``gap`` after the visitor's previous one and belongs to
    the hour of its first click on the home page.
    """
    url, at = F.col("url"), F.struct("ts_ms", "seq")
    seen = running(_clicks(spark, data_dir, "user_name").select("user_name", "url", "ts_ms", "seq"),
                   ["user_name"], ["ts_ms", "seq"],
                   [Running("_before", "max", F.col("ts_ms")),
                    Running("_home", "max", F.when(url == "./home", F.col("ts_ms")))], BLOCK_MS, inclusive=False)
    starts = F.when(F.col("_before").isNull() | (F.col("ts_ms") - F.col("_before") >= to_millis(gap)), F.col("ts_ms"))
    session = running(seen, ["user_name"], ["ts_ms", "seq"], [Running("_start", "max", starts)], BLOCK_MS)
    # An item counts once the session has a click on the home page behind it.
    item = url.startswith("./item/") & (F.col("_home") >= F.col("_start"))
    reached = session.groupBy("user_name", "_start").agg(
        F.min(F.when(url == "./home", F.col("ts_ms"))).alias("_h"), F.min(F.when(item, at)).alias("_i"),
        F.max(F.when(url == "./checkout", at)).alias("_c")).where(F.col("_h").isNotNull())
    visitors = reached.groupBy((F.floor(F.col("_h") / HOUR_MS) * HOUR_MS).alias("_hour"), "user_name").agg(
        F.max(F.col("_i").isNotNull()).alias("_i"), F.max(F.coalesce(F.col("_c") > F.col("_i"), F.lit(False))).alias("_c"))
    return visitors.groupBy("_hour").agg(
        F.count(F.lit(1)).alias("home_visitors"), F.count_if("_i").alias("item_visitors"),
        F.count_if("_c").alias("checkout_visitors")).select(
        F.timestamp_millis("_hour").alias("hour_start"), "home_visitors", "item_visitors", "checkout_visitors")


CHECKOUT_FUNNEL_SQL = f"""
WITH {CLICKS_CTE},
b AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS took FROM clicks
      WHERE user_name IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE took IS NULL OR took >= 1800000)
                OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS sid FROM b),
r AS (SELECT *, row_number() OVER (PARTITION BY user_name, sid ORDER BY ts_ms, seq) AS n FROM s),
h AS (SELECT user_name, sid, min(n) AS hn, min(ts_ms) AS h_ms FROM r WHERE url = './home' GROUP BY ALL),
i AS (SELECT h.*, (SELECT min(n) FROM r WHERE r.user_name = h.user_name AND r.sid = h.sid AND n > hn
                   AND url LIKE './item/%') AS i_n FROM h),
c AS (SELECT i.*, EXISTS (SELECT 1 FROM r WHERE r.user_name = i.user_name AND r.sid = i.sid AND n > i_n
                          AND url = './checkout') AS done FROM i)
SELECT make_timestamp(h_ms // 3600000 * 3600000000) AS hour_start, count(DISTINCT user_name) AS home_visitors,
       count(DISTINCT user_name) FILTER (WHERE i_n IS NOT NULL) AS item_visitors,
       count(DISTINCT user_name) FILTER (WHERE done) AS checkout_visitors
FROM c GROUP BY hour_start
"""


def traffic_report_corrections(spark: SparkSession, data_dir: str, grace: str = "5 seconds") -> DataFrame:
    """Hourly page views and visitors per URL as published ``grace`` after the hour, and as they are
    after late clicks, for the URLs that had any.  A missing user name is one visitor."""
    hour = F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS))
    rows = _clicks(spark, data_dir, "url").select("url", "user_name", hour.alias("_hour"), "arrival_ts")
    in_time = F.unix_micros("arrival_ts") < (F.col("_hour") + HOUR_MS + to_millis(grace)) * 1000
    per_visitor = rows.groupBy("_hour", "url", "user_name").agg(
        F.count_if(in_time).alias("_then"), F.count(F.lit(1)).alias("_now"))
    return (per_visitor.groupBy("_hour", "url").agg(
        F.sum("_then").alias("pv_published"), F.sum("_now").alias("pv_final"),
        F.count_if(F.col("_then") > 0).alias("uv_published"), F.count(F.lit(1)).alias("uv_final"))
        .where("pv_published < pv_final")
        .select(F.timestamp_millis("_hour").alias("hour_start"), "url", "pv_published", "pv_final", "uv_published", "uv_final"))


TRAFFIC_REPORT_CORRECTIONS_SQL = f"""
WITH {CLICKS_CTE},
c AS (SELECT url, coalesce('u' || user_name, '-') AS u, ts_ms // 3600000 AS h,
             epoch_us(arrival_ts) < (ts_ms // 3600000 + 1) * 3600000000 + 5000000 AS in_time
      FROM clicks WHERE url IS NOT NULL)
SELECT make_timestamp(h * 3600000000) AS hour_start, url, count(*) FILTER (WHERE in_time) AS pv_published,
       count(*) AS pv_final, count(DISTINCT u) FILTER (WHERE in_time) AS uv_published, count(DISTINCT u) AS uv_final
FROM c GROUP BY h, url HAVING pv_published < pv_final
"""


def unified_click_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every click of the log and of the bus once, with its number of rows and messages.

    Clicks are merged by (user, url, time) into ``<out>/clicks``, so that a second run on the same
    input changes nothing.  Log rows and messages without a readable click are set aside in
    ``<out>/rejected_rows`` and ``<out>/rejected_messages``.
    """
    ensure_utc(spark)
    target = out_dir or run_dir(spark, "unified_clicks")
    log = with_event_time(read_table(spark, data_dir, "page_views"))
    messages = with_event_time(bus.decode_frames(bus.dedupe_frames(read_table(spark, data_dir, "view_frames"))))
    readable = F.col("parsed") & F.col("ts").isNotNull()
    append_batch(log.where("ts IS NULL").select("seq", "access_time"), FolderTable(f"{target}/rejected_rows"), 0)
    append_batch(messages.where(~readable).select(*bus.MESSAGE_ID, "value"), FolderTable(f"{target}/rejected_messages"), 0)
    click = ["user_name", "url", "ts"]
    found = (log.where("ts IS NOT NULL").select(*click, F.lit(1).alias("_l"), F.lit(0).alias("_b"))
                .unionByName(messages.where(readable).select(*click, F.lit(0).alias("_l"), F.lit(1).alias("_b")))
                .groupBy(*click).agg(F.sum("_l").alias("log_rows"), F.sum("_b").alias("bus_messages")))
    merge_latest(spark, f"{target}/clicks", found.withColumn("_deleted", F.lit(False)), click, ["log_rows", "bus_messages"])
    stored = read_current(spark, f"{target}/clicks")
    return (found.limit(0) if stored is None else stored).select(*click, "log_rows", "bus_messages")


UNIFIED_CLICK_STORE_SQL = rf"""
WITH {CLICKS_CTE},
v AS (SELECT any_value(value) AS value FROM view_frames GROUP BY topic, "partition", "offset"),
d AS (SELECT try(decode(value)) AS txt FROM v),
m AS (SELECT regexp_extract(txt, '(?s)^WebPageAccessEvent\{{userName=''([^'']*)'', url=''([^'']*)'', accessTime=(.*)\}}$',
                            ['u', 'v', 't']) AS f
      FROM d WHERE regexp_full_match(txt, '(?s)WebPageAccessEvent\{{userName=''([^'']*)'', url=''([^'']*)'', accessTime=(.*)\}}')),
b AS (SELECT nullif(f.u, 'null') AS user_name, nullif(f.v, 'null') AS url, try_strptime(f.t, '%Y-%m-%d %H:%M:%S') AS ts
      FROM m WHERE regexp_full_match(f.t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')),
a AS (SELECT user_name, url, ts, 1 AS l, 0 AS b FROM clicks
      UNION ALL SELECT user_name, url, ts, 0, 1 FROM b WHERE ts IS NOT NULL)
SELECT user_name, url, ts, sum(l)::BIGINT AS log_rows, sum(b)::BIGINT AS bus_messages FROM a GROUP BY ALL
"""
