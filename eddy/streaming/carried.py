"""What a stream job remembers from one micro-batch to the next, as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.session import path_exists
from eddy.sinks.batches import run_of


class Carried:
    """A table that every micro-batch of a job replaces, for use inside ``foreachBatch``.

    A retried batch starts from what the batch before it left, and so does a restart from the
    same checkpoint.  A new checkpoint starts with an empty table.  The tables of older batches
    are removed again by the process that wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, checkpoint: str, schema: str) -> None:
        self.spark, self.schema, self.path = spark, schema, f"{path}/{run_of(checkpoint)}"
        self._fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._written: list[str] = []

    def _name(self, batch_id: int, closing: bool = False) -> str:
        return f"{int(batch_id):012d}" + ("-closed" if closing else "")

    def _folder(self, path: str):
        folder = self._fs.Path(path)
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def newest(self, before_batch: int | None = None) -> str | None:
        """The name of the newest complete table, or of the newest one before a batch."""
        if not path_exists(self.spark, self.path):
            return None
        folder, fs = self._folder(self.path)
        names = sorted((f.getPath().getName() for f in fs.listStatus(folder)), reverse=True)
        limit = None if before_batch is None else self._name(before_batch)
        return next((n for n in names if (limit is None or n < limit) and path_exists(self.spark, f"{self.path}/{n}/_SUCCESS")), None)

    def read(self, name: str | None) -> DataFrame:
        if name is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")

    def before(self, batch_id: int) -> DataFrame:
        """What the batches before ``batch_id`` left."""
        return self.read(self.newest(batch_id))

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Keep ``df`` for the next batch."""
        self._save(df, self._name(batch_id))

    def close(self, df: DataFrame, after: str) -> None:
        """Replace the table named ``after`` while no batch runs."""
        self._save(df, self._name(int(after[:12]), closing=True))

    def _save(self, df: DataFrame, name: str) -> None:
        target = f"{self.path}/{name}"
        df.write.mode("overwrite").parquet(target)
        if target not in self._written:
            self._written.append(target)
        while len(self._written) > 2:  # a retried batch needs the table before its own
            folder, fs = self._folder(self._written.pop(0))
            fs.delete(folder, True)
