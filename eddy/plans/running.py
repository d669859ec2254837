"""Per-event running results over the click log and the control stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import running as R
from eddy.operators import timers
from eddy.operators.events import clicks, to_millis
from eddy.plans.clicks import CLICKS_CTE
from eddy.session import ensure_utc
from eddy.tables import read_table


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "page_views").where(F.col("user_name").isNotNull())


def running_user_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative page views per user, one row per click in seq order."""
    v = _visits(spark, data_dir).select("seq", "user_name")
    return R.running_count(v, "user_name", "pv")


RUNNING_USER_PV_SQL = """
SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv
FROM page_views WHERE user_name IS NOT NULL
"""


def user_pv_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total page views per user and the seq of the user's last click."""
    v = _visits(spark, data_dir)
    return v.groupBy("user_name").agg(F.count(F.lit(1)).alias("pv"), F.max("seq").alias("last_seq"))


USER_PV_TOTALS_SQL = """
SELECT user_name, count(*) AS pv, max(seq) AS last_seq FROM page_views
WHERE user_name IS NOT NULL GROUP BY user_name
"""


def running_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each click, the user with the most page views so far (newest wins a tie)."""
    v = _visits(spark, data_dir).select("seq", "user_name")
    return R.running_leader(v, "user_name").select("seq", "leader", "leader_pv")


RUNNING_LEADER_SQL = """
WITH c AS (SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv
           FROM page_views WHERE user_name IS NOT NULL),
m AS (SELECT seq, max({'pv': pv, 's': seq, 'u': user_name}) OVER (ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM c)
SELECT seq, b.u AS leader, b.pv AS leader_pv FROM m
"""


def _control(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "control_updates")


def running_max_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per control key, the running maximum setting, with the key's first row's seq and time."""
    c = _control(spark, data_dir)
    out = R.running_max(c, "cfg_key", "cfg_value", ["seq", "updated_at"])
    return out.select("seq", "cfg_key", "max_value", "first_seq", "first_updated_at")


RUNNING_MAX_VALUE_SQL = """
SELECT seq, cfg_key,
       max(cfg_value) OVER (PARTITION BY cfg_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS max_value,
       first_value(seq) OVER (PARTITION BY cfg_key ORDER BY seq) AS first_seq,
       first_value(updated_at) OVER (PARTITION BY cfg_key ORDER BY seq) AS first_updated_at
FROM control_updates
"""


def running_max_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per control key, the row with the largest setting so far (earliest wins a tie)."""
    c = _control(spark, data_dir)
    out = R.running_max_by(c, "cfg_key", "cfg_value", ["updated_at"])
    return out.select("seq", "cfg_key", "best_seq", "best_value", "best_updated_at")


RUNNING_MAX_BY_VALUE_SQL = """
WITH b AS (SELECT seq, cfg_key, max(CASE WHEN cfg_value IS NOT NULL
                  THEN {'v': cfg_value, 'ns': -seq, 'u': updated_at} END)
           OVER (PARTITION BY cfg_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
           FROM control_updates)
SELECT seq, cfg_key, -b.ns AS best_seq, b.v AS best_value, b.u AS best_updated_at FROM b
"""


def ordered_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clicks whose event time is below the largest time of any earlier click (by seq)."""
    ensure_utc(spark)
    c = clicks(read_table(spark, data_dir, "page_views")).select("seq", "ts")
    return R.flag_out_of_order(c).select("seq", "ts", "prev_max_ts", "out_of_order")


ORDERED_EVENT_TIME_SQL = f"""
WITH {CLICKS_CTE},
p AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ts
      FROM clicks)
SELECT seq, ts, prev_max_ts, coalesce(ts < prev_max_ts, false) AS out_of_order FROM p
"""


def bounded_lateness(spark: SparkSession, data_dir: str, delay: str = "5 seconds",
                     size: str = "10 seconds") -> DataFrame:
    """Flag clicks that miss their 10 s window under a 5 s out-of-order allowance.

    ``late_clicks`` gives the late rows as their own output.
    """
    ensure_utc(spark)
    c = clicks(read_table(spark, data_dir, "page_views")).select("seq", "ts", "ts_ms")
    out = R.flag_late(c, to_millis(delay), to_millis(size))
    return out.select("seq", "ts", "window_start", "window_end", "late")


def late_clicks(flagged: DataFrame) -> DataFrame:
    """Side output of ``bounded_lateness``: only the late rows."""
    return flagged.where(F.col("late"))


BOUNDED_LATENESS_SQL = f"""
WITH {CLICKS_CTE},
p AS (SELECT seq, ts, ts_ms, (ts_ms // 10000) * 10000 AS s,
             max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
      FROM clicks)
SELECT seq, ts, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       coalesce(s + 10000 <= pm - 5000, false) AS late FROM p
"""


def count_window_mean_time(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Mean event time (epoch ms) of each run of five consecutive clicks of a user."""
    ensure_utc(spark)
    c = clicks(read_table(spark, data_dir, "page_views"), required=("user_name",))
    out = R.count_window_mean(c.select("seq", "user_name", "ts_ms"), "user_name", "ts_ms", n)
    return out.select("user_name", "group_no", F.col("mean").alias("mean_ts_ms"))


COUNT_WINDOW_MEAN_TIME_SQL = f"""
WITH {CLICKS_CTE},
n AS (SELECT user_name, ts_ms, (row_number() OVER (PARTITION BY user_name ORDER BY seq) - 1) // 5 AS group_no
      FROM clicks WHERE user_name IS NOT NULL)
SELECT user_name, group_no, avg(ts_ms)::DOUBLE AS mean_ts_ms FROM n
GROUP BY user_name, group_no HAVING count(*) = 5
"""


def delayed_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One follow-up callback per user 10 s of event time after each click (distinct callbacks)."""
    ensure_utc(spark)
    c = clicks(read_table(spark, data_dir, "page_views"), required=("user_name",))
    return timers.followups(c, "user_name", "10 seconds")


DELAYED_FOLLOWUPS_SQL = f"""
WITH {CLICKS_CTE}
SELECT user_name, ts + INTERVAL 10 SECOND AS fire_time, count(*) AS triggers
FROM clicks WHERE user_name IS NOT NULL GROUP BY ALL
"""


def delayed_cumulative_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten seconds after every click, the user's lifetime page views up to that moment."""
    ensure_utc(spark)
    c = clicks(read_table(spark, data_dir, "page_views"), required=("user_name",))
    return timers.delayed_counts(c.select("user_name", "ts_ms"), "user_name", "10 seconds")


DELAYED_CUMULATIVE_PV_SQL = f"""
WITH {CLICKS_CTE},
u AS (SELECT user_name, ts FROM clicks WHERE user_name IS NOT NULL),
f AS (SELECT DISTINCT user_name, ts + INTERVAL 10 SECOND AS fire_time FROM u)
SELECT f.user_name, f.fire_time, count(*) AS pv
FROM f JOIN u ON u.user_name = f.user_name AND u.ts <= f.fire_time
GROUP BY f.user_name, f.fire_time
"""


def periodic_cumulative_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pending 10 s report per user, re-armed by the first click after it fires."""
    ensure_utc(spark)
    c = clicks(read_table(spark, data_dir, "page_views"), required=("user_name",))
    return timers.periodic_reports(c.select("user_name", "ts_ms"), "user_name", "10 seconds")
