"""Retry-safe appends: every batch carries its run and its id, and re-running a
batch replaces exactly the rows that batch wrote before.

Two targets share the interface: a folder-backed table (one sub-folder per run
and batch, overwritten on retry) and a relational table over JDBC (the batch's
earlier rows are deleted, then the batch is inserted, both keyed by the
``run_id`` and ``batch_id`` columns).  Streams call ``append_batch`` from
``foreachBatch``, which hands over the batch id; batch ids start again with
every new checkpoint, so the run id is derived from the checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_COL, BATCH_COL = "run_id", "batch_id"
SINGLE_RUN = "single"


def run_of(checkpoint: str) -> str:
    """The run id of a stream: the same after a restart, another for a new checkpoint folder."""
    return "run-" + sha256(checkpoint.encode()).hexdigest()[:24]


@dataclass(frozen=True)
class FolderTable:
    """A table stored as Parquet under ``path``, partitioned by run and batch id."""

    path: str

    def append(self, df: DataFrame, batch_id: int, run: str) -> None:
        # Overwrite only this batch's folder: a retried batch replaces its own rows.
        df.drop(RUN_COL, BATCH_COL).write.mode("overwrite").parquet(
            f"{self.path}/{RUN_COL}={run}/{BATCH_COL}={int(batch_id)}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


@dataclass(frozen=True)
class JdbcTable:
    """A relational table reached over JDBC; connection settings come from the caller."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)

    def _execute(self, spark: SparkSession, sql: str) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            try:
                stmt.executeUpdate(sql)
            finally:
                stmt.close()
        finally:
            conn.close()

    def _exists(self, spark: SparkSession) -> bool:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            name = self.table.split(".")[-1]
            return any(conn.getMetaData().getTables(None, None, n, None).next() for n in {name, name.upper(), name.lower()})
        finally:
            conn.close()

    def append(self, df: DataFrame, batch_id: int, run: str) -> None:
        spark = df.sparkSession
        if self._exists(spark):
            self._execute(spark, f"DELETE FROM {self.table} WHERE {RUN_COL} = '{run}' AND {BATCH_COL} = {int(batch_id)}")
        df.write.jdbc(self.url, self.table, mode="append", properties=self.properties)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)


def append_batch(df: DataFrame, target: FolderTable | JdbcTable, batch_id: int, run: str = SINGLE_RUN) -> None:
    """Append ``df`` as batch ``batch_id`` of ``run``; running it again for the same ids does not add rows twice."""
    target.append(df.withColumns({RUN_COL: F.lit(run), BATCH_COL: F.lit(int(batch_id)).cast("bigint")}), batch_id, run)


def read_appended(spark: SparkSession, target: FolderTable | JdbcTable, run: str | None = None) -> DataFrame:
    """All rows appended so far, or those of one run, without the run and batch id columns."""
    rows = target.read(spark)
    return (rows if run is None else rows.where(F.col(RUN_COL) == run)).drop(RUN_COL, BATCH_COL)
