"""Lookup joins against small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_settings(updates: DataFrame, key: str = "cfg_key", value: str = "cfg_value",
                    order: str = "seq") -> DataFrame:
    """The setting of each key from its highest-``order`` update (a null setting stays null)."""
    return (updates.groupBy(key).agg(F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("_l"))
                   .select(key, F.col("_l.v").alias(value)))


def config_lookup(events: DataFrame, updates: DataFrame, on: str, key: str = "cfg_key", value: str = "cfg_value",
                  order: str = "seq") -> DataFrame:
    """Attach the current setting of ``events[on]`` (exact match) to every event.

    Adaptive execution broadcasts the settings (one row per key) when their measured size
    allows it, and splits hot keys otherwise.
    """
    settings = latest_settings(updates, key, value, order)
    return events.join(settings, events[on] == settings[key], "left").drop(key)
