"""Who is on the site together, what they look at, and what settings do to a page's traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators.events import clicks, to_millis
from eddy.operators.history import latest_per_instant, periods
from eddy.operators.scan import Running, running
from eddy.operators.windows import sessions
from eddy.plans.clicks import CLICKS_CTE
from eddy.session import ensure_utc, run_dir
from eddy.tables import read_table

HOUR_S = 3600
HOUR_US = 3_600_000_000
#: Tasks that the items of one visitor spread over when they are paired.
SPREAD = 16
#: Visitors with the most items, whose items are marked instead of paired.
BUSIEST = 8


def related_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every item page, the ``n`` items that the most visitors saw too (two at least).

    Pairing the items of one visitor takes the square of their number, so one who saw nearly
    everything costs more than all others together.  The few busiest visitors are one bit each
    in a mark on every item instead: two items' marks tell how many of these saw both.  Only the
    other visitors' items are paired, dealt over several tasks per visitor.  Items that no other
    visitor saw together are related by their marks alone.  Of such items with one mark only
    the first few can be among the best, as they all share as many visitors with any given item.
    """
    pv, base = read_table(spark, data_dir, "page_views"), run_dir(spark, "related_items")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    def best(df: DataFrame, by: str, most: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("common_visitors"), "related"))
        return df.withColumn("place", place).where(F.col("place") <= most)

    seen = kept(pv.where("user_name IS NOT NULL AND startswith(url, './item/')").select("user_name", "url").distinct(), "seen")
    busiest = [r[0] for r in seen.groupBy("user_name").count().orderBy(F.desc("count"), "user_name").limit(BUSIEST).collect()]
    bit = F.lit(0).cast("bigint")
    for i, name in enumerate(busiest):
        bit = F.when(F.col("user_name") == name, F.lit(1 << i).cast("bigint")).otherwise(bit)
    # Numbered in the order of their urls, so that numbers settle ties.
    items = kept(seen.groupBy("url").agg(F.count(F.lit(1)).alias("visitors"), F.sum(bit).alias("mark")).where("visitors > 1")
                 .orderBy("url").select(F.monotonically_increasing_id().alias("item"), "url", "mark"), "items")

    both_saw = lambda x, y: F.bit_count(F.col(x).bitwiseAND(F.col(y))).cast("bigint")
    rest = seen.where(bit == 0).join(items, "url")
    one = rest.select("user_name", F.col("item").alias("a"), F.col("mark").alias("mark_a"), F.pmod(F.xxhash64("item"), F.lit(SPREAD)).cast("int").alias("part"))
    other = rest.select("user_name", F.col("item").alias("b"), F.col("mark").alias("mark_b"), F.explode(F.array(*map(F.lit, range(SPREAD)))).alias("part"))
    common = one.join(other, ["user_name", "part"]).where("a < b").groupBy("a", "b").agg(
        (F.count(F.lit(1)) + F.max(both_saw("mark_a", "mark_b"))).alias("common_visitors")).where("common_visitors > 1")
    paired = common.select(F.inline(F.array(*(F.struct(F.col(x).alias("item"), F.col(y).alias("related"), "common_visitors")
                                              for x, y in (("a", "b"), ("b", "a"))))))

    # One more than asked for, as an item is not related to itself.
    first = Window.partitionBy("mark").orderBy("item")
    marked = items.where("mark <> 0").withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= n + 1)
    by_mark = best(items.select(F.col("mark").alias("own")).distinct().crossJoin(marked.select(F.col("item").alias("related"), "mark")).select(
        "own", "related", both_saw("own", "mark").alias("common_visitors")).where("common_visitors > 1"), "own", n + 1)
    by_mark = items.join(by_mark, F.col("mark") == F.col("own")).where("item <> related").select("item", "related", "common_visitors")

    # A pair found both ways counts with all its visitors.
    found = best(paired, "item", n).drop("place").unionByName(by_mark).groupBy("item", "related").agg(F.max("common_visitors").alias("common_visitors"))
    return best(found, "item", n).join(items.select("item", F.col("url").alias("item_url")), "item").join(
        items.select(F.col("item").alias("related"), F.col("url").alias("related_url")), "related").select("item_url", "place", "related_url", "common_visitors")


RELATED_ITEMS_SQL = """
WITH s AS (SELECT DISTINCT user_name, url FROM page_views WHERE user_name IS NOT NULL AND starts_with(url, './item/')),
p AS (SELECT a.url AS item_url, b.url AS related_url, count(*) AS common_visitors FROM s a JOIN s b USING (user_name)
      WHERE a.url <> b.url GROUP BY ALL HAVING count(*) > 1)
SELECT item_url, (row_number() OVER (PARTITION BY item_url ORDER BY common_visitors DESC, related_url))::INTEGER AS place, related_url,
       common_visitors FROM p QUALIFY place <= 10
"""


def peak_concurrent_visitors(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Per hour, the largest number of visitors on the site in the same second, and the first such second.

    A visitor is there from the first to the last click of a session, both seconds included.
    """
    ensure_utc(spark)
    visits = sessions(clicks(read_table(spark, data_dir, "page_views"), required=("user_name",)), "user_name", gap).select(
        F.unix_seconds("session_start").alias("first"), (F.unix_seconds("session_end") - to_millis(gap) // 1000).alias("last"))  # sessions end a gap after their last click
    hour = lambda c: F.floor(F.col(c) / HOUR_S)
    # A visit that goes on into an hour is counted there from the hour's first second.
    begun = F.when(hour("last") > hour("first"), F.transform(F.sequence(hour("first") + 1, hour("last")), lambda h: F.struct(
        (h * HOUR_S).alias("t"), F.lit(0).alias("d")))).otherwise(F.array().cast("array<struct<t:bigint,d:int>>"))
    steps = visits.select(F.inline(F.concat(F.array(F.struct(F.col("first").alias("t"), F.lit(1).alias("d")),
                                                    F.struct((F.col("last") + 1).alias("t"), F.lit(-1).alias("d"))), begun)))
    present = running(steps.groupBy("t").agg(F.sum("d").alias("d")), [], ["t"], [Running("n", "sum", F.col("d"))], HOUR_S)
    peaks = present.groupBy(hour("t").alias("h")).agg(F.max(F.struct("n", (-F.col("t")).alias("t"))).alias("peak")).where("peak.n > 0")
    return peaks.select(F.timestamp_seconds(F.col("h") * HOUR_S).alias("hour_start"), F.col("peak.n").alias("peak_visitors"),
                        F.timestamp_seconds(-F.col("peak.t")).alias("peak_at"))


PEAK_CONCURRENT_VISITORS_SQL = f"""
WITH {CLICKS_CTE},
c AS (SELECT user_name, ts_ms // 1000 AS s, coalesce(ts_ms - lag(ts_ms) OVER w >= 1800000, true) AS new FROM clicks WHERE user_name IS NOT NULL
      WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms)),
n AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY user_name ORDER BY s ROWS UNBOUNDED PRECEDING) AS visit FROM c),
v AS (SELECT min(s) AS a, max(s) AS b FROM n GROUP BY user_name, visit),
t AS (SELECT DISTINCT t FROM (SELECT a AS t FROM v UNION ALL SELECT unnest(range(a // 3600 + 1, b // 3600 + 1)) * 3600 FROM v)),
k AS (SELECT t, (SELECT count(*) FROM v WHERE a <= t AND t <= b) AS n FROM t)
SELECT make_timestamp(t // 3600 * 3600000000) AS hour_start, max(n) AS peak_visitors, make_timestamp(arg_max(t, n * 100000000000 - t) * 1000000) AS peak_at
FROM k GROUP BY t // 3600
"""


def setting_period_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and visitors (null is one) of a page in every period in which one setting was in force.

    Clicks are counted per page, second and visitor before they look up their period, in a scan
    over blocks of time, so a page with most of the clicks is no single task's work.
    """
    ensure_utc(spark)
    at = F.unix_micros("updated_at").alias("at")
    updates = read_table(spark, data_dir, "control_updates").select("cfg_key", at, "seq", F.lit(True).alias("set"), "cfg_value")
    spans = periods(latest_per_instant(updates, "cfg_key", "at", "seq", "set", "cfg_value"), "cfg_key", "at", "set", "cfg_value", HOUR_US)
    seen = (clicks(read_table(spark, data_dir, "page_views"), required=("url",)).groupBy(F.col("url").alias("cfg_key"), F.unix_micros("ts").alias("at"), "user_name")
            .agg(F.count(F.lit(1)).alias("n")).join(spans.select("cfg_key").distinct(), "cfg_key", "left_semi"))
    asked = seen.select("cfg_key", "at").distinct().withColumn("asks", F.lit(1))
    line = spans.select("cfg_key", F.col("valid_from_ms").alias("at"), F.lit(0).alias("asks")).unionByName(asked)
    start = running(line, ["cfg_key"], ["at", "asks"], [Running("start", "max", F.when(F.col("asks") == 0, F.col("at")))], HOUR_US).where(
        "asks = 1 AND start IS NOT NULL")
    traffic = (seen.join(start, ["cfg_key", "at"]).groupBy("cfg_key", "start", "user_name").agg(F.sum("n").alias("n"))
               .groupBy("cfg_key", F.col("start").alias("valid_from_ms")).agg(F.sum("n").alias("pv"), F.count(F.lit(1)).alias("uv")))
    return spans.join(traffic, ["cfg_key", "valid_from_ms"], "left").select(
        "cfg_key", F.timestamp_micros("valid_from_ms").alias("valid_from"), F.timestamp_micros("valid_to_ms").alias("valid_to"), "cfg_value",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("pv", "uv")))


SETTING_PERIOD_TRAFFIC_SQL = f"""
WITH {CLICKS_CTE},
s AS (SELECT cfg_key, updated_at, cfg_value FROM control_updates QUALIFY row_number() OVER (PARTITION BY cfg_key, updated_at ORDER BY seq DESC) = 1),
o AS (SELECT *, row_number() OVER w = 1 OR cfg_value IS DISTINCT FROM lag(cfg_value) OVER w AS new FROM s WINDOW w AS (PARTITION BY cfg_key ORDER BY updated_at)),
p AS (SELECT cfg_key, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY cfg_key ORDER BY updated_at) AS valid_to, cfg_value FROM o WHERE new)
SELECT cfg_key, valid_from, valid_to, cfg_value, count(c.seq) AS pv, count(DISTINCT CASE WHEN c.seq IS NOT NULL THEN coalesce('u' || user_name, '-') END) AS uv
FROM p LEFT JOIN clicks c ON c.url = cfg_key AND c.ts >= valid_from::TIMESTAMP AND (valid_to IS NULL OR c.ts < valid_to::TIMESTAMP) GROUP BY ALL
"""
