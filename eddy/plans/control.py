"""Jobs over the key/value control stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.operators.joins import config_lookup
from eddy.session import ensure_utc
from eddy.tables import read_table


def broadcast_config_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the current setting of its URL (highest-seq control row wins)."""
    ensure_utc(spark)
    pv = read_table(spark, data_dir, "page_views").select("seq", "url")
    updates = read_table(spark, data_dir, "control_updates")
    return config_lookup(pv, updates, "url").select("seq", "url", "cfg_value")


BROADCAST_CONFIG_LOOKUP_SQL = """
WITH cfg AS (SELECT cfg_key, cfg_value FROM control_updates
             QUALIFY row_number() OVER (PARTITION BY cfg_key ORDER BY seq DESC) = 1)
SELECT p.seq, p.url, c.cfg_value FROM page_views p LEFT JOIN cfg c ON p.url = c.cfg_key
"""
