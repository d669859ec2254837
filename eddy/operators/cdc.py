"""Change data capture: normalising change records, current images, joins of
captured versions and per-group counts of current rows.

A change record carries ``topic`` (``<prefix>.<database>.<table>``), ``op``
(``r`` snapshot read, ``c`` insert, ``u`` update, ``d`` delete), JSON
``before`` / ``after`` images, a commit time ``ts_ms`` and a capture position
``seq``.  The latest change of a key is the one with the highest
``(ts_ms, seq)``; it is found with a struct maximum per key, which Spark
aggregates partially before the shuffle, so repeated or hot keys stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.cdc import clean_image, image_field, op_word, row_image, topic_part
from eddy.operators.scan import Running, running


TOPIC_PREFIX = "cdc"


def normalize(records: DataFrame) -> DataFrame:
    """Uniform change table: db, table_name, images without null fields, operation word."""
    return records.select(
        "seq", topic_part("topic", 1).alias("db"), topic_part("topic", 2).alias("table_name"),
        clean_image("before").alias("before_json"), clean_image("after").alias("after_json"),
        op_word("op").alias("op"), "ts_ms")


def for_tables(records: DataFrame, tables: list[str], db: str | None = None) -> DataFrame:
    """Change records of the listed tables, of database ``db`` if given.

    With a database the whole topic is compared, which reaches the scan as a filter.
    """
    if db is not None:
        return records.where(F.col("topic").isin(*(f"{TOPIC_PREFIX}.{db}.{t}" for t in tables)))
    return records.where(topic_part("topic", 2).isin(*tables))


def snapshot_and_tail(records: DataFrame, tables: list[str], db: str | None = None) -> DataFrame:
    """Snapshot rows (``op = r``) first, then all later changes, as one tagged feed.

    The union places every snapshot partition before every tail partition, so
    a consumer reading partitions in order sees the snapshot first without a
    global sort.
    """
    rows = for_tables(records, tables, db).select(
        "seq", topic_part("topic", 2).alias("table_name"), "op", "before", "after", "ts_ms")
    snap = rows.where(F.col("op") == "r").withColumn("phase", F.lit("SNAPSHOT"))
    tail = rows.where(F.col("op") != "r").withColumn("phase", F.lit("TAIL"))
    cols = ["seq", "table_name", "phase", "op", "before", "after", "ts_ms"]
    return snap.select(*cols).unionByName(tail.select(*cols))


def keyed_changes(records: DataFrame, keys: dict[str, str], db: str) -> DataFrame:
    """Changes of the tables in ``keys`` with the id of their row: ``position``, ``table_name``, ``row_id``, op, images, time.

    ``keys`` maps a table to the field that holds its rows' ids.  Changes without one are left out.
    """
    image, table = row_image("after", "before", "op"), topic_part("topic", 2)
    row_id = F.coalesce(*(F.when(table == t, image_field(image, key)) for t, key in keys.items()))
    return for_tables(records, list(keys), db).select(
        F.col("seq").alias("position"), table.alias("table_name"), row_id.alias("row_id"), "op", "before", "after", "ts_ms").where("row_id IS NOT NULL")


def _as_object(image: str):
    """An image as sorted fields, so that equal objects are equal whatever their key order, spacing and null fields."""
    fields = F.map_entries(F.from_json(image, "map<string,variant>"))
    known = F.filter(F.transform(fields, lambda f: F.struct(f["key"].alias("k"), F.to_json(f["value"]).alias("v"))), lambda f: f["v"].isNotNull() & (f["v"] != "null"))
    return F.array_sort(known)


def lost_changes(changes: DataFrame) -> DataFrame:
    """Where the log lacks changes of a row: ``table_name``, ``row_id``, ``seq``, ``from_ms`` and ``to_ms``.

    ``changes`` are ``keyed_changes``.  Something is missing before a change whose ``before`` differs
    from what the row's previous change left, in the time between the two (from its beginning
    if there is none).  Snapshot reads have no ``before`` and show nothing.  Repeated captures count once.
    """
    once = changes.groupBy("table_name", "row_id", "op", "before", "after", "ts_ms").agg(F.min("position").alias("seq"))
    images = once.select("table_name", "row_id", "op", "ts_ms", "seq", _as_object("before").alias("before"), _as_object("after").alias("after"))
    placed = running(images, ["table_name", "row_id"], ["ts_ms", "seq"], [Running("_p", "max", F.struct("ts_ms", "seq", "after"))], 86_400_000, inclusive=False)
    return placed.where((F.col("op") != "r") & ~F.col("before").eqNullSafe(F.col("_p.after"))).select(
        "table_name", "row_id", "seq", F.col("_p.ts_ms").alias("from_ms"), F.col("ts_ms").alias("to_ms"))


def snapshot_at(changes: DataFrame, position: int) -> DataFrame:
    """The rows that exist after all ``keyed_changes`` up to ``position``, as snapshot reads at that position."""
    newest = (changes.where(F.col("position") <= position).groupBy("table_name", "row_id")
                     .agg(F.max(F.struct("ts_ms", "position", "op", "after")).alias("_v")).where("_v.op <> 'd'"))
    return newest.select(F.lit(position).cast("bigint").alias("position"), "table_name", "row_id", F.lit("r").alias("op"),
                         F.lit(None).cast("string").alias("before"), "_v.after", "_v.ts_ms")


def versions(records: DataFrame, table: str, fields: dict[str, str], db: str | None = None,
             keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Typed rows from ``after`` of every non-delete change of ``table`` (one per record), with its columns ``keep``."""
    rows = for_tables(records, [table], db).where(F.col("op").isin("r", "c", "u"))
    parsed = F.from_json("after", "struct<" + ",".join(f"{k}:{t}" for k, t in fields.items()) + ">")
    return rows.select(*keep, parsed.alias("_img")).select(*keep, *[F.col(f"_img.{k}").alias(k) for k in fields])


def latest_images(records: DataFrame, table: str, key: str, db: str | None = None) -> DataFrame:
    """Latest change per primary key of ``table``: key, op, image, seq, ts_ms.

    The key comes from ``after``, or from ``before`` for a delete; records
    whose image lacks the key share one null key, as a SQL grouping would.
    Repeated captures of one change change nothing.
    """
    rows = for_tables(records, [table], db)
    img = row_image("after", "before", "op")
    keyed = rows.select(image_field(img, key).alias(key),
                        F.struct("ts_ms", "seq", "op", "after").alias("_v"))
    latest = keyed.groupBy(key).agg(F.max("_v").alias("_v"))
    return latest.select(key, F.col("_v.op").alias("op"), F.col("_v.after").alias("after"),
                         F.col("_v.seq").alias("last_seq"), F.col("_v.ts_ms").alias("last_ts_ms"))


def latest_changes(records: DataFrame, table: str, key: str, fields: dict[str, str]) -> DataFrame:
    """One merge row per key of ``table``: typed fields of its latest change,
    ``last_seq``, ``last_ts_ms`` and ``_deleted`` (a delete becomes a tombstone)."""
    latest = latest_images(records, table, key)
    parsed = F.from_json("after", "struct<" + ",".join(f"{k}:{t}" for k, t in fields.items()) + ">")
    return latest.select(key, parsed.alias("_img"), "last_seq", "last_ts_ms", "op").select(
        key, *[F.col(f"_img.{k}").alias(k) for k in fields if k != key], "last_seq", "last_ts_ms",
        (F.col("op") == "d").alias("_deleted"))


def current_rows(records: DataFrame, table: str, key: str, fields: dict[str, str]) -> DataFrame:
    """Current rows of ``table``: keys whose latest change is not a delete, typed from ``after``."""
    latest = latest_images(records, table, key).where(F.col("op") != "d")
    parsed = F.from_json("after", "struct<" + ",".join(f"{k}:{t}" for k, t in fields.items()) + ">")
    return latest.select(key, parsed.alias("_img"), "last_seq", "last_ts_ms").select(
        key, *[F.col(f"_img.{k}").alias(k) for k in fields if k != key], "last_seq", "last_ts_ms")


def group_member_counts(members: DataFrame, groups: DataFrame, group_key: str,
                        group_cols: list[str], name: str) -> DataFrame:
    """Members per existing group: members are counted per group key first (partial
    aggregation, so a crowded group costs nothing extra), then joined with one
    row per group."""
    counts = (members.where(F.col(group_key).isNotNull())
                     .groupBy(group_key).agg(F.count(F.lit(1)).alias(name)))
    return counts.join(groups.select(group_key, *group_cols), on=group_key, how="inner").select(
        group_key, *group_cols, name)


def bag_inner_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every matching pair of versions on equal non-null ``key`` (duplicates multiply).

    Adaptive execution splits a hot key's partition across tasks (skew join).
    """
    return left.where(F.col(key).isNotNull()).join(right.where(F.col(key).isNotNull()), on=key, how="inner")


def bag_full_join(left: DataFrame, right: DataFrame, key: str, left_cols: list[str],
                  right_cols: list[str]) -> DataFrame:
    """Full outer bag join on ``key`` (a null key matches nothing), built from
    skew-safe parts: the inner join, left rows whose key has no right row, and
    right rows whose key has no left row.  The anti-joins probe only the
    distinct keys of the other side.
    """
    inner = bag_inner_join(left, right, key).select(*left_cols, key, *right_cols)
    right_keys = right.where(F.col(key).isNotNull()).select(key).distinct()
    left_keys = left.where(F.col(key).isNotNull()).select(key).distinct()
    left_only = (left.join(right_keys, on=key, how="left_anti")
                     .select(*left_cols, key, *[F.lit(None).cast(right.schema[c].dataType).alias(c)
                                                for c in right_cols]))
    right_only = (right.join(left_keys, on=key, how="left_anti")
                       .select(*[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols],
                               key, *right_cols))
    return inner.unionByName(left_only).unionByName(right_only)


def change_summary(records: DataFrame) -> DataFrame:
    """Records, distinct records, first and last commit time per (table, op).

    Distinct records are counted by first grouping on the whole record (so
    repeated captures collapse where they are), then summing per (table, op).
    """
    per_record = (records.groupBy("topic", "op", "before", "after", "ts_ms")
                         .agg(F.count(F.lit(1)).alias("_n")))
    return (per_record.groupBy(topic_part("topic", 2).alias("table_name"), "op")
                      .agg(F.sum("_n").alias("records"), F.count(F.lit(1)).alias("distinct_records"),
                           F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")))
