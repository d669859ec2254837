"""Message-bus frames: consuming, de-duplicating and decoding click events.

Frames have the bus record layout ``topic, partition, offset, key, value,
timestamp``; ``(topic, partition, offset)`` names one message, and a
redelivered message is an exact copy.  Values are the UTF-8 text of a
rendered click event.  The Kafka reader and writer here are thin settings
over Spark's ``kafka`` source and sink; decoding works on any frame table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_ID = ["topic", "partition", "offset"]
# A rendered click event; user and url are quoted and free of quotes, the time runs to the closing brace.
EVENT_PATTERN = r"(?s)^WebPageAccessEvent\{userName='([^']*)', url='([^']*)', accessTime=(.*)\}\z"


def kafka_ingest(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Stream of frames from a Kafka topic; consumed offsets live in the query's checkpoint."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_ID, "key", "value", "timestamp")


def kafka_publish(df: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write ``key`` / ``value`` rows to a Kafka topic (at-least-once)."""
    writer = df.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def dedupe_frames(frames: DataFrame) -> DataFrame:
    """One row per message id; copies are identical, so any copy may be kept.

    The per-message aggregation is partial before the shuffle, so copies in
    the same task collapse before they travel.
    """
    return frames.dropDuplicates(MESSAGE_ID)


def _null_text(c: Column) -> Column:
    return F.when(c == "null", F.lit(None).cast("string")).otherwise(c)


def decode_frames(frames: DataFrame) -> DataFrame:
    """Frames with their value decoded: ``parsed`` (bool) and the event fields as text.

    A value parses when it is valid UTF-8 and exactly a rendered click event;
    a field whose text is ``null`` becomes null.
    """
    text = F.col("value").cast("string")
    ok = F.col("value").isNotNull() & F.is_valid_utf8(text) & text.rlike(EVENT_PATTERN)
    return frames.select(
        *MESSAGE_ID, "key", "value", "timestamp", ok.alias("parsed"),
        _null_text(F.regexp_extract(text, EVENT_PATTERN, 1)).alias("user_name"),
        _null_text(F.regexp_extract(text, EVENT_PATTERN, 2)).alias("url"),
        _null_text(F.regexp_extract(text, EVENT_PATTERN, 3)).alias("access_time"))


def parsed_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("parsed")).select(
        *MESSAGE_ID, "user_name", "url", "access_time", F.col("timestamp").alias("frame_ts"))


def rejected_frames(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("parsed")).select(*MESSAGE_ID)
