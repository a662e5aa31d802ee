"""Small sources and sinks: literal rows, parallel ranges, declared CSV tables and console output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of literal rows with a fixed schema (parameters, control rows, tests)."""
    return spark.createDataFrame(rows, schema)


def parallel_range(spark: SparkSession, n: int, partitions: int, replicate: bool = False) -> DataFrame:
    """``value`` 0..n-1 spread over ``partitions`` partitions, or all of it once per partition.

    With ``replicate`` each partition emits the whole range, tagged with its
    ``partition_id``, as a source whose every subtask produces the same rows.
    """
    base = spark.range(0, n, numPartitions=partitions).select(F.col("id").alias("value"))
    if not replicate:
        return base.withColumn("partition_id", F.spark_partition_id())
    if n <= 0:
        return spark.createDataFrame([], "value long, partition_id int")
    parts = spark.range(0, partitions, numPartitions=partitions).select(F.col("id").cast("int").alias("partition_id"))
    return parts.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("value"),
                        "partition_id")


def csv_table(spark: SparkSession, name: str, path: str, schema: str) -> DataFrame:
    """Declare a headerless CSV folder as a SQL view with a fixed schema, and return it."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} ({schema}) USING csv "
              f"OPTIONS (path '{path}', header 'false')")
    return spark.table(name)


def write_console(df: DataFrame, label: str = "", rows: int = 20, trigger: str | None = None):
    """Print a table (``show``) or start a console sink for a stream; streams return the running query."""
    if not df.isStreaming:
        if label:
            print(label)
        df.show(rows, truncate=False)
        return None
    writer = df.writeStream.format("console").option("truncate", "false").option("numRows", str(rows))
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.outputMode("append").queryName(label or None).start()
