"""Message topics: a stored one that needs no broker, and one on a message bus.

Both take ``key`` and ``value`` columns through ``append_batch``, like the tables of
``eddy.sinks.batches``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.session import path_exists, shared_dir
from eddy.sinks.batches import FolderTable
from eddy.sources.bus import kafka_publish
from eddy.tables import VIEW_FRAMES_SCHEMA


@dataclass(frozen=True)
class StoredTopic:
    """A topic kept as bus records under ``path``: topic, partition, offset, key, value, timestamp.

    Every partition gives out rising offsets, with gaps, across batches and runs.  A batch
    reserves its offsets before it writes its messages.  A retried batch replaces its messages
    under new offsets, so readers may see them twice but miss none.  Only one publisher may
    write to a topic at a time.
    """

    path: str
    name: str
    partitions: int = 8

    def append(self, df: DataFrame, batch_id: int, run: str) -> None:
        spark = df.sparkSession
        shared_dir(spark)
        # Messages with a key stay in its partition; the others follow the task that reads them.
        to = F.when(F.col("key").isNull(), F.spark_partition_id()).otherwise(F.xxhash64("key"))
        rows = df.select("key", "value", F.pmod(to, F.lit(self.partitions)).cast("int").alias("partition"),
                         F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at"))
        rows = rows.checkpoint()  # the numbering must not change between its two uses
        sizes = rows.groupBy("partition", "_task").agg((F.max("_at") + 1).alias("_size"))
        earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
        first = F.coalesce("next", F.lit(0)) + F.coalesce(F.sum("_size").over(earlier), F.lit(0))
        starts = sizes.join(self.ends(spark), "partition", "left").select("partition", "_task", "_size", first.alias("_first")).checkpoint()
        (starts.groupBy("partition").agg(F.max(F.col("_first") + F.col("_size")).alias("next"))
               .coalesce(1).write.mode("append").parquet(f"{self.path}/ends"))
        messages = rows.join(starts, ["partition", "_task"]).select(
            F.lit(self.name).alias("topic"), "partition", (F.col("_first") + F.col("_at")).alias("offset"), "key", "value",
            F.current_timestamp().alias("timestamp"))
        FolderTable(f"{self.path}/messages").append(messages, batch_id, run)

    def ends(self, spark: SparkSession) -> DataFrame:
        """The next free offset (``next``) of every partition in use."""
        schema = "partition int, next bigint"
        if not path_exists(spark, f"{self.path}/ends"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/ends").groupBy("partition").agg(F.max("next").alias("next"))

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages, with the run and batch that wrote them."""
        if not path_exists(spark, f"{self.path}/messages"):
            return spark.createDataFrame([], f"{VIEW_FRAMES_SCHEMA}, run_id string, batch_id bigint")
        return FolderTable(f"{self.path}/messages").read(spark)


@dataclass(frozen=True)
class BusTopic:
    """A topic of a Kafka cluster; a retried batch sends its messages again."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, batch_id: int, run: str) -> None:
        kafka_publish(df, self.servers, self.name, self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """The messages in the topic now."""
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers).option("subscribe", self.name)
        return reader.options(**self.options).load()
