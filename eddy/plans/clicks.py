"""Click-log reports: windowed page views, unique visitors, hot URLs, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.render import render_window_count
from eddy.operators import windows as W
from eddy.operators.events import clicks
from eddy.session import ensure_utc
from eddy.tables import read_table

# Clicks with a readable event time, in DuckDB: the strict text form, read as UTC.
CLICKS_CTE = r"""
clicks AS (
  SELECT *, epoch_ms(ts) AS ts_ms FROM (
    SELECT *, CASE WHEN regexp_full_match(access_time,
                        '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(access_time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM page_views) WHERE ts IS NOT NULL)
"""


def _page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "page_views")


def url_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per URL in 10 s windows sliding every 5 s."""
    c = clicks(_page_views(spark, data_dir), required=("url",))
    return W.window_counts(c, ["url"], "10 seconds", "5 seconds")


URL_SLIDING_COUNTS_SQL = f"""
WITH {CLICKS_CTE},
w AS (SELECT url, ts_ms, (ts_ms // 5000 - i) * 5000 AS s FROM clicks, range(2) g(i) WHERE url IS NOT NULL)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       url, count(*) AS clicks
FROM w WHERE ts_ms < s + 10000 GROUP BY s, url
"""


def hot_urls_top_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most-clicked URLs of each 10 s window sliding every 5 s.

    Ties are broken by URL in code-point order, so the ranking is deterministic.
    """
    counts = url_sliding_counts(spark, data_dir)
    ranked = W.top_n_per_window(counts, n, [F.col("clicks").desc(), F.col("url").asc()])
    return ranked.select("window_start", "window_end", "url", "clicks", F.col("rnk").cast("int"))


HOT_URLS_TOP_N_SQL = f"""
WITH c AS ({URL_SLIDING_COUNTS_SQL})
SELECT window_start, window_end, url, clicks,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, url) AS INTEGER) AS rnk
FROM c QUALIFY rnk <= 3
"""


def user_gapped_window_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per user in 10 s windows starting every 15 s (5 s gaps count nowhere)."""
    c = clicks(_page_views(spark, data_dir), required=("user_name",))
    return W.window_counts(c, ["user_name"], "10 seconds", "15 seconds", count_name="pv")


USER_GAPPED_WINDOW_PV_SQL = f"""
WITH {CLICKS_CTE}
SELECT make_timestamp((ts_ms // 15000) * 15000 * 1000) AS window_start,
       make_timestamp(((ts_ms // 15000) * 15000 + 10000) * 1000) AS window_end,
       user_name, count(*) AS pv
FROM clicks WHERE user_name IS NOT NULL AND ts_ms % 15000 < 10000
GROUP BY ALL
"""


def user_tumbling_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per user in 10 s tumbling windows."""
    c = clicks(_page_views(spark, data_dir), required=("user_name",))
    return W.window_counts(c, ["user_name"], "10 seconds", count_name="pv")


USER_TUMBLING_PV_SQL = f"""
WITH {CLICKS_CTE}
SELECT make_timestamp((ts_ms // 10000) * 10000 * 1000) AS window_start,
       make_timestamp(((ts_ms // 10000) * 10000 + 10000) * 1000) AS window_end,
       user_name, count(*) AS pv
FROM clicks WHERE user_name IS NOT NULL GROUP BY ALL
"""


def arrival_window_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per user in 10 s tumbling windows of arrival time (stored ``arrival_ts``)."""
    pv = _page_views(spark, data_dir).where(F.col("user_name").isNotNull())
    pv = pv.withColumn("arrival_ms", F.unix_millis("arrival_ts"))
    return W.window_counts(pv, ["user_name"], "10 seconds", ms_col="arrival_ms", count_name="pv")


ARRIVAL_WINDOW_PV_SQL = """
WITH a AS (SELECT user_name, epoch_us(arrival_ts) // 1000 AS ms FROM page_views WHERE user_name IS NOT NULL)
SELECT make_timestamp((ms // 10000) * 10000 * 1000) AS window_start,
       make_timestamp(((ms // 10000) * 10000 + 10000) * 1000) AS window_end,
       user_name, count(*) AS pv
FROM a GROUP BY ALL
"""


def views_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-wide page views / unique visitors per 10 s tumbling window (null is one visitor)."""
    c = clicks(_page_views(spark, data_dir))
    return W.views_per_visitor(c, "user_name", "10 seconds")


VIEWS_PER_VISITOR_SQL = f"""
WITH {CLICKS_CTE},
g AS (SELECT (ts_ms // 10000) * 10000 AS s, count(*) AS pv,
             count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS uv
      FROM clicks GROUP BY 1)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       pv, uv, pv::DOUBLE / uv AS views_per_visitor FROM g
"""


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact unique visitors per 20 s tumbling window, site-wide (null is one visitor)."""
    c = clicks(_page_views(spark, data_dir))
    return W.window_unique(c, "user_name", "20 seconds")


UNIQUE_VISITORS_SQL = f"""
WITH {CLICKS_CTE}
SELECT make_timestamp((ts_ms // 20000) * 20000 * 1000) AS window_start,
       make_timestamp(((ts_ms // 20000) * 20000 + 20000) * 1000) AS window_end,
       count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS uv
FROM clicks GROUP BY 1, 2
"""


def window_event_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 10 s / 5 s sliding window, the user's click positions (seq) ascending."""
    c = clicks(_page_views(spark, data_dir), required=("user_name",))
    return W.window_event_lists(c, "user_name", "10 seconds", "5 seconds")


WINDOW_EVENT_LISTS_SQL = f"""
WITH {CLICKS_CTE},
w AS (SELECT user_name, seq, ts_ms, (ts_ms // 5000 - i) * 5000 AS s
      FROM clicks, range(2) g(i) WHERE user_name IS NOT NULL)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       user_name, list(seq ORDER BY seq) AS seqs, count(*) AS n_events
FROM w WHERE ts_ms < s + 10000 GROUP BY s, user_name
"""


def hourly_url_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic report: page views and exact unique visitors per URL per UTC hour."""
    c = clicks(_page_views(spark, data_dir), required=("url",))
    out = W.window_unique(c, "user_name", "1 hour", keys=("url",), with_pv=True)
    return out.select(F.col("window_start").alias("hour_start"), "url", "pv", "uv")


HOURLY_URL_PV_UV_SQL = f"""
WITH {CLICKS_CTE}
SELECT make_timestamp((ts_ms // 3600000) * 3600000 * 1000) AS hour_start, url, count(*) AS pv,
       count(DISTINCT user_name) + max(CASE WHEN user_name IS NULL THEN 1 ELSE 0 END) AS uv
FROM clicks WHERE url IS NOT NULL GROUP BY 1, 2
"""


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact page views and approximate unique visitors (HLL++, 2 % error) per UTC hour."""
    c = clicks(_page_views(spark, data_dir), required=("user_name",))
    return W.approx_window_unique(c, "user_name", "1 hour", start_name="hour_start")


def approx_hourly_url_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach report: exact page views and approximate unique visitors per URL per UTC hour."""
    c = clicks(_page_views(spark, data_dir), required=("user_name", "url"))
    return W.approx_window_unique(c, "user_name", "1 hour", keys=("url",), start_name="hour_start")


def user_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Per user, sessions separated by at least ``gap`` of event time, with bounds and click counts."""
    c = clicks(_page_views(spark, data_dir), required=("user_name",))
    return W.sessions(c, "user_name", gap)


USER_SESSIONS_SQL = f"""
WITH {CLICKS_CTE},
o AS (SELECT user_name, ts, seq, CASE WHEN lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) IS NULL
                 OR ts >= lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
      FROM clicks WHERE user_name IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_name ORDER BY ts, seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT user_name, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS clicks
FROM s GROUP BY user_name, sid
"""


def url_bounce_rate(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Bounce rate per landing page: of the sessions (30 min gap) that start on a URL,
    the share with a single click.

    The landing URL is the URL of a session's first click (earliest event time,
    then lowest seq); a null URL is its own landing page.
    """
    c = clicks(_page_views(spark, data_dir), required=("user_name",))
    s = W.sessions(c, "user_name", gap, first=("seq", "url"))
    return (s.groupBy(F.col("first_url").alias("landing_url"))
             .agg(F.count(F.lit(1)).alias("sessions"), F.sum((F.col("clicks") == 1).cast("bigint")).alias("bounces"))
             .withColumn("bounce_rate", F.col("bounces").cast("double") / F.col("sessions").cast("double")))


URL_BOUNCE_RATE_SQL = f"""
WITH {CLICKS_CTE},
o AS (SELECT user_name, ts, seq, url, CASE WHEN lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) IS NULL
                 OR ts >= lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
      FROM clicks WHERE user_name IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_name ORDER BY ts, seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
g AS (SELECT user_name, sid, count(*) AS clicks, (list(url ORDER BY ts, seq))[1] AS landing_url FROM s
      GROUP BY user_name, sid)
SELECT landing_url, count(*) AS sessions, sum(CASE WHEN clicks = 1 THEN 1 ELSE 0 END)::BIGINT AS bounces,
       sum(CASE WHEN clicks = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS bounce_rate
FROM g GROUP BY landing_url
"""


def render_window_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding URL counts rendered as window-count text lines (epoch-ms bounds)."""
    counts = url_sliding_counts(spark, data_dir)
    line = render_window_count(F.unix_millis("window_start"), F.unix_millis("window_end"), "url", "clicks")
    return counts.select("window_start", "url", line.alias("line"))


RENDER_WINDOW_COUNT_LINES_SQL = f"""
WITH c AS ({URL_SLIDING_COUNTS_SQL})
SELECT window_start, url,
       printf('UrlClickCountWindow{{start=%d, end=%d, url=''%s'', count=%d}}',
              epoch_ms(window_start), epoch_ms(window_end), url, clicks) AS line
FROM c
"""
