"""A caller's SQL over a stream, its answer kept up to date in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.sinks.batches import run_of
from eddy.sinks.tables import read_current
from eddy.streaming.carried import Carried
from eddy.streaming.clicks import run_upserted_counts
from eddy.streaming.runner import run_until_caught_up


def run_sql_report(rows: DataFrame, view: str, query: str, out: str, checkpoint: str, keys: list[str] | None = None) -> None:
    """Answer ``query``, a grouped query over the stream ``rows`` under the name ``view``, after every micro-batch.

    ``keys`` names the columns of the answer that the query groups by; each batch then writes only
    the groups that it changed.  Without them each batch writes the whole answer, which also
    serves queries whose groups can leave it again (``HAVING``, ``ORDER BY ... LIMIT``).
    """
    rows.createOrReplaceTempView(view)
    spark = rows.sparkSession
    answer = spark.sql(query)
    if keys:
        run_upserted_counts(answer, keys, out, checkpoint)
        return
    whole = Carried(spark, out, checkpoint, answer.schema.simpleString())
    run_until_caught_up(answer, checkpoint, "complete", for_each_batch=whole.save)


def read_sql_report(spark: SparkSession, out: str, checkpoint: str) -> DataFrame | None:
    """The answer over all rows that the run of ``checkpoint`` has read (None before its first batch)."""
    current = read_current(spark, f"{out}/{run_of(checkpoint)}")
    if current is not None:
        return current
    newest = Carried(spark, out, checkpoint, "").newest()
    return None if newest is None else spark.read.parquet(f"{out}/{run_of(checkpoint)}/{newest}")
