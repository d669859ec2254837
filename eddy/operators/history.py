"""Validity periods: from the states that a key takes over time to the stretches in which it stays the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.scan import Running, running

BLOCK_MS = 3_600_000


def latest_per_instant(changes: DataFrame, key: str, at: str, order: str, exists: str, value: str) -> DataFrame:
    """One state per key and instant: that of the change with the highest ``order``.  Null keys are left out."""
    return (changes.where(F.col(key).isNotNull()).groupBy(key, at)
                   .agg(F.max(F.struct(order, exists, value)).alias("_s"))
                   .select(key, at, F.col(f"_s.{exists}").alias(exists), F.col(f"_s.{value}").alias(value)))


def periods(states: DataFrame, key: str, at: str, exists: str, value: str, block: int = BLOCK_MS) -> DataFrame:
    """The longest periods in which a key exists and ``value`` stays the same (null is a value).

    ``states`` holds one row per key and instant ``at`` (epoch milliseconds, or a finer unit with a
    ``block`` to match, which the result then has too).  Periods are
    ``[valid_from_ms, valid_to_ms)``; ``valid_to_ms`` is null while nothing has ended the period.
    Both neighbours of a state come from blocked scans, so a key with a long history is spread
    over many tasks.
    """
    before = running(states, [key], [at], [Running("_p", "max", F.struct(at, exists, value))], block, inclusive=False)
    existed = F.coalesce(F.col(f"_p.{exists}"), F.lit(False))
    same = (existed == F.col(exists)) & (~F.col(exists) | F.col(f"_p.{value}").eqNullSafe(F.col(value)))
    changed = before.where(~same).select(key, at, exists, value, (-F.col(at)).alias("_back"))
    ended = running(changed, [key], ["_back"], [Running("valid_to_ms", "min", F.col(at))], block, inclusive=False)
    return ended.where(exists).select(key, value, F.col(at).alias("valid_from_ms"), "valid_to_ms")


def member_count_states(memberships: DataFrame, groups: DataFrame, group: str, at: str, exists: str,
                        name: str) -> DataFrame:
    """The state of each group at every instant at which it or its number of members changes.

    ``memberships`` are periods with the column ``group``; ``groups`` holds the groups' own states.
    """
    member = memberships.where(F.col(group).isNotNull())
    steps = member.select(group, F.col("valid_from_ms").alias(at), F.lit(1).alias("_d")).unionByName(
        member.where("valid_to_ms IS NOT NULL").select(group, F.col("valid_to_ms").alias(at), F.lit(-1).alias("_d")))
    both = (steps.withColumn(exists, F.lit(None).cast("boolean"))
                 .unionByName(groups.select(group, at, F.lit(0).alias("_d"), exists))
                 .groupBy(group, at).agg(F.sum("_d").alias("_d"), F.max(exists).alias("_e")))
    known = F.when(F.col("_e").isNotNull(), F.struct(at, "_e"))
    summed = running(both, [group], [at], [Running(name, "sum", F.col("_d")), Running("_k", "max", known)], BLOCK_MS)
    return summed.select(group, at, F.coalesce("_k._e", F.lit(False)).alias(exists), name)
