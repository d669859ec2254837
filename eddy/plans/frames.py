"""Message-bus jobs: de-duplicating, decoding and publishing click frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.render import render_event
from eddy.session import ensure_utc, path_exists, run_dir
from eddy.sinks.batches import BATCH_COL, FolderTable, append_batch, read_appended, run_of
from eddy.sinks.topics import BusTopic, StoredTopic
from eddy.sources import bus
from eddy.tables import read_table


def dedupe_bus_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus frames with exact redeliveries removed (one row per message id)."""
    ensure_utc(spark)
    return bus.dedupe_frames(read_table(spark, data_dir, "view_frames"))


DEDUPE_BUS_FRAMES_SQL = """
SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
       any_value("timestamp") AS "timestamp"
FROM view_frames GROUP BY topic, "partition", "offset"
"""


def frame_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consume click frames: drop redeliveries, decode values, quarantine the rest.

    Lands parsed messages in ``clicks`` and the ids of the others in ``rejects`` below ``out_dir``,
    and then saves the offsets consumed.  A further run into the same folder starts behind
    them; one that was stopped before it had saved its offsets is done again.  Returns all
    messages landed there.
    """
    ensure_utc(spark)
    target = out_dir or run_dir(spark, "frame_ingest")
    landed, rejects, offsets = (FolderTable(f"{target}/{name}") for name in ("clicks", "rejects", "offsets"))
    frames, runs_before = read_table(spark, data_dir, "view_frames"), 0
    if path_exists(spark, offsets.path):
        saved = offsets.read(spark)
        runs_before = saved.agg(F.max(BATCH_COL)).first()[0] + 1
        last = saved.groupBy("topic", "partition").agg(F.max("last_offset").alias("_last"))
        frames = frames.join(last, ["topic", "partition"], "left").where("_last IS NULL OR offset > _last").drop("_last")
    decoded = bus.decode_frames(bus.dedupe_frames(frames)).persist()
    append_batch(bus.parsed_events(decoded), landed, runs_before)
    append_batch(bus.rejected_frames(decoded), rejects, runs_before)
    consumed = decoded.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"))
    # One row at least, so that every run is counted.
    marker = spark.range(1).select(F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
                                   F.lit(None).cast("bigint").alias("last_offset"))
    append_batch(consumed.unionByName(marker), offsets, runs_before)
    decoded.unpersist()
    return read_appended(spark, landed)


# Deduplicated frames with their value decoded (null when not valid UTF-8) and matched.
_FRAMES_DECODED_SQL = r"""
d AS (SELECT topic, "partition", "offset", any_value(value) AS value, any_value("timestamp") AS ts
      FROM view_frames GROUP BY ALL),
t AS (SELECT *, try(decode(value)) AS txt FROM d),
m AS (SELECT *, regexp_extract(txt, '(?s)^WebPageAccessEvent\{userName=''([^'']*)'', url=''([^'']*)'', accessTime=(.*)\}$',
                               ['u', 'v', 't']) AS f
      FROM t WHERE regexp_full_match(txt, '(?s)WebPageAccessEvent\{userName=''([^'']*)'', url=''([^'']*)'', accessTime=(.*)\}'))
"""

FRAME_INGEST_SQL = f"""
WITH {_FRAMES_DECODED_SQL}
SELECT topic, "partition", "offset", nullif(f.u, 'null') AS user_name, nullif(f.v, 'null') AS url,
       nullif(f.t, 'null') AS access_time, ts AS frame_ts FROM m
"""


def frame_publish(spark: SparkSession, data_dir: str, target: StoredTopic | BusTopic | None = None) -> DataFrame:
    """Publish every click as a rendered UTF-8 message with no key, and return the messages beside their seq.

    ``target`` is the caller's topic, to which every run adds its messages; without one they go
    to a stored topic of their own.
    """
    ensure_utc(spark)
    own = run_dir(spark, "frame_publish")
    pv = read_table(spark, data_dir, "page_views")
    msgs = pv.select("seq", F.lit(None).cast("binary").alias("key"), F.encode(render_event(), "UTF-8").alias("value"))
    append_batch(msgs, target or StoredTopic(own, "web.page_views"), 0, run_of(own))
    return msgs


FRAME_PUBLISH_SQL = """
SELECT seq, NULL::BLOB AS key,
       encode(printf('WebPageAccessEvent{userName=''%s'', url=''%s'', accessTime=%s}',
                     coalesce(user_name, 'null'), coalesce(url, 'null'), coalesce(access_time, 'null'))) AS value
FROM page_views
"""
