"""Message topics: Kafka, or a folder that stores a topic as files.

Both forms use Kafka's record shape, ``topic_partition``, ``topic_offset``,
``record_ts`` and a string ``value``, so jobs are written once and run against
a broker in production or a file log where no broker is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "topic_partition int, topic_offset bigint, record_ts timestamp, value string"


def _from_kafka(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
                      F.col("timestamp").alias("record_ts"), F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str | None = None, topic: str | None = None,
               path: str | None = None, starting_offsets: str = "earliest",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic as string values with its partition, offset and broker time.

    With ``servers`` and ``topic`` it reads Kafka; with ``path`` it reads a
    folder of Parquet files holding records in the same shape.
    """
    if servers:
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
        return _from_kafka(raw)
    reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_topic_batch(spark: SparkSession, servers: str | None = None, topic: str | None = None,
                     path: str | None = None) -> DataFrame:
    """The whole topic as a batch table (same shape as :func:`read_topic`)."""
    if servers:
        raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic).option("startingOffsets", "earliest").load())
        return _from_kafka(raw)
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def as_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Unkeyed string messages: a null ``key`` and the text unchanged as ``value``."""
    return df.select(F.lit(None).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def write_topic(messages: DataFrame, servers: str | None = None, topic: str | None = None,
                path: str | None = None) -> None:
    """Publish ``key``/``value`` messages to Kafka, or append them to a file topic at ``path``."""
    if servers:
        (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
         .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        return
    messages.write.mode("append").parquet(path)
