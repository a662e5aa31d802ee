"""Reading corpus tables and landing small intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import ensure_checkpoint_dir


def read_corpus(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One corpus table stored as Parquet under ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


#: Spark's setting for the rows that a Python worker gets at a time, and our limit: texts can be long.
BATCH_ROWS_CONF, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def small_batches(spark: SparkSession) -> None:
    """Has the session hand texts to Python workers in batches of at most BATCH_ROWS, so that neither side holds many of them."""
    if not 0 < int(spark.conf.get(BATCH_ROWS_CONF)) <= BATCH_ROWS:
        spark.conf.set(BATCH_ROWS_CONF, BATCH_ROWS)


def landed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs no rerun.

    Meant for narrow tables (ids, hashes, counts) that several later steps read.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
