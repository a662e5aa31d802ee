"""Typed readers for the shop's raw event tables.

Every table is read with a fixed schema: nothing is inferred from the data, so
a malformed file fails loudly instead of silently changing a column's type.
Event times are UTC ``timestamp`` columns; ``user_behavior.ts`` stays epoch
seconds as delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "user_behavior": "arrival_seq bigint, user_id string, item_id string, category_id string, "
                     "behavior string, ts bigint",
    "behavior_lines": "topic_partition int, topic_offset bigint, record_ts timestamp, value string",
    "click_events": "click_id bigint, username string, url string, ts timestamp, arrival_ts timestamp",
    "user_filters": "filter_id bigint, username string, ts timestamp",
    "order_events": "event_id bigint, order_id string, event_type string, ts timestamp",
    "app_payments": "payment_id bigint, order_id string, event_type string, ts timestamp",
    "wallet_receipts": "receipt_id bigint, order_id string, event_type string, ts timestamp",
    "sensor_readings": "reading_id bigint, sensor_id string, temperature double, ts timestamp",
    "login_events": "login_id bigint, user_id string, status string, ts timestamp",
    "int_feed": "seq bigint, source string, value int, ts timestamp",
    "word_lines": "line_id bigint, line string",
    "flow_edges": "src string, dst string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one event table stored as Parquet under ``base_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_if_written(spark: SparkSession, path: str, schema: str, parts: Sequence[str] | None = None) -> DataFrame:
    """The Parquet files under ``path``, or no rows while the folder does not exist; any other error is raised.

    With ``parts`` only these folders below ``path`` are listed and read.
    """
    def written(folder: str) -> bool:
        found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)

    folders = [f for f in ([path] if parts is None else [f"{path}/{part}" for part in parts]) if written(f)]
    if folders:
        return spark.read.schema(schema).option("basePath", path).parquet(*folders)
    return spark.createDataFrame([], schema)


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Read a folder that receives files of one table as a stream, with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
