"""Starting streaming queries that process what is available and stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_until_caught_up(writer_df: DataFrame, checkpoint: str, output_mode: str = "append",
                        sink: str | None = None, path: str | None = None,
                        for_each_batch: Callable[[DataFrame, int], None] | None = None,
                        table: str | None = None, timeout_s: float | None = None) -> StreamingQuery:
    """Run a query with ``availableNow``: consume everything present, then stop.

    Exactly one of ``path`` (file sink of format ``sink``), ``for_each_batch``
    or ``table`` names the output.
    """
    w = writer_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if for_each_batch is not None:
        q = w.foreachBatch(for_each_batch).start()
    elif table is not None:
        q = w.toTable(table)
    else:
        q = w.format(sink or "parquet").option("path", path).start()
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q
