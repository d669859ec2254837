"""Joins that keep up with their inputs: clicks with changing settings, and two change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators import cdc
from eddy.operators.scan import Running, running
from eddy.sinks.batches import FolderTable, append_batch, run_of
from eddy.sinks.tables import merge_latest, read_current
from eddy.streaming.runner import run_until_caught_up
from eddy.streaming.sinks import run_appends

HOUR_S = 3600
HOURS_PER_BLOCK = 168


def _hour(time: str):
    return F.floor(F.unix_seconds(time) / HOUR_S).cast("bigint")


def run_settings(updates: DataFrame, settings_dir: str, checkpoint: str) -> None:
    """Keep, per key and hour of its updates, the setting with the highest seq."""
    spark = updates.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = (batch.groupBy("cfg_key", _hour("updated_at").alias("hour")).agg(F.max(F.struct("seq", "cfg_value")).alias("_s"))
                       .select("cfg_key", "hour", "_s.seq", "_s.cfg_value", F.lit(False).alias("_deleted")))
        merge_latest(spark, settings_dir, newest, ["cfg_key", "hour"], ["seq"])

    run_until_caught_up(updates, checkpoint, "append", for_each_batch=merge)


def run_config_lookup(page_views: DataFrame, settings_dir: str, out: str, checkpoint: str) -> None:
    """Attach to each click the setting of its URL as of the hour in which the click arrived.

    Run it after ``run_settings`` has read that hour.  Later settings never change an earlier
    hour, so a retried micro-batch gives the same rows however far the settings have moved on.
    """
    spark = page_views.sparkSession

    def attach(batch: DataFrame, batch_id: int) -> None:
        visits = batch.select("seq", "url", _hour("arrival_ts").alias("hour"))
        settings = read_current(spark, settings_dir)
        if settings is None:
            found = visits.withColumn("cfg_value", F.lit(None).cast("bigint"))
        else:
            # One line of time per key: its settings, and after those of the same hour the visits' questions.
            asked = visits.where("url IS NOT NULL").select(F.col("url").alias("cfg_key"), "hour").distinct()
            both = settings.select("cfg_key", "hour", F.lit(0).alias("_ask"), F.struct("seq", "cfg_value").alias("_s")).unionByName(
                asked.withColumn("_ask", F.lit(1)), allowMissingColumns=True)
            answers = running(both, ["cfg_key"], ["hour", "_ask"], [Running("_now", "max", F.col("_s"))], HOURS_PER_BLOCK)
            current = answers.where("_ask = 1").select(F.col("cfg_key").alias("url"), "hour", "_now.cfg_value")
            found = visits.join(current, ["url", "hour"], "left")
        append_batch(found.select("seq", "url", "cfg_value"), FolderTable(out), batch_id, run_of(checkpoint))

    run_until_caught_up(page_views, checkpoint, "append", for_each_batch=attach)


def run_version_join(changes: DataFrame, left: tuple[str, dict[str, str]], right: tuple[str, dict[str, str]], key: str,
                     db: str, columns: list[str], out: str, checkpoint: str, parts: int = 8) -> None:
    """Every pair of a ``left`` and a ``right`` version (table, fields) with equal ``key``, once, when the later one arrives.

    Spark keeps all versions of both sides as state.  Each key is dealt over ``parts`` tasks:
    a left version goes to one of them, a right version to all, so the right side should be the smaller one.
    """
    part = F.pmod("seq", F.lit(parts)).cast("int")
    a = cdc.versions(changes, *left, db).where(F.col(key).isNotNull()).withColumn("_part", part).drop("seq")
    b = cdc.versions(changes, *right, db).where(F.col(key).isNotNull()).withColumn(
        "_part", F.explode(F.array(*map(F.lit, range(parts))))).drop("seq")
    run_appends(a.join(b, [key, "_part"]).select(columns), FolderTable(out), checkpoint)


def run_version_full_join(changes: DataFrame, left: tuple[str, dict[str, str]], right: tuple[str, dict[str, str]], key: str,
                          db: str, out: str, checkpoint: str, within: str = "1 hour", parts: int = 8) -> None:
    """Full outer join of two tables' versions (table, fields) with equal ``key`` and commit times at most ``within`` apart.

    Writes ``left_seq``, ``right_seq`` and the fields of both.  A match is written when its later
    version arrives, and a version without any once the stream has gone on by ``within`` after the
    last time that could match; Spark then drops it from its state.  Versions that arrive
    ``within`` or more behind the newest may be left out.  Versions without key match nothing.

    As in ``run_version_join``, a left version goes to one of ``parts`` tasks and a right one to
    all, so that a frequent key spreads.  A right version has no match if it has none in any part:
    all its copies leave the state in the same micro-batch, where they are counted.
    """
    def side(spec: tuple[str, dict[str, str]], name: str, part) -> DataFrame:
        found = F.coalesce(F.col(key).cast("string"), F.concat(F.lit(f"{name} "), F.col("seq")))
        return cdc.versions(changes, *spec, db, ("seq", "ts_ms")).select(
            F.struct("seq", *spec[1]).alias(name), found.alias(f"{name}_key"), part.alias(f"{name}_part"),
            F.timestamp_millis("ts_ms").alias(f"{name}_time")).withWatermark(f"{name}_time", within)

    a = side(left, "left", F.pmod("seq", F.lit(parts)).cast("int"))
    b = side(right, "right", F.explode(F.array(*map(F.lit, range(parts)))))
    near = F.expr(f"left_time BETWEEN right_time - INTERVAL {within} AND right_time + INTERVAL {within}")
    same = (F.col("left_key") == F.col("right_key")) & (F.col("left_part") == F.col("right_part"))
    table, run = FolderTable(out), run_of(checkpoint)
    fields = [F.coalesce(f"left.{key}", f"right.{key}").alias(key),
              *(F.col(f"{name}.{c}").alias(c) for name, spec in (("left", left), ("right", right)) for c in spec[1] if c != key)]

    def report(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # reading it twice would run the join twice
        try:
            alone = batch.where("left IS NULL").groupBy("right").count().where(F.col("count") == parts)
            rows = batch.where("left IS NOT NULL").unionByName(alone.drop("count"), allowMissingColumns=True)
            append_batch(rows.select(F.col("left.seq").alias("left_seq"), F.col("right.seq").alias("right_seq"), *fields), table, batch_id, run)
        finally:
            batch.unpersist()

    run_until_caught_up(a.join(b, same & near, "full_outer").select("left", "right"), checkpoint, "append", for_each_batch=report)
