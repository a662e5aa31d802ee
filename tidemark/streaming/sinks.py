"""Starting, running and writing streaming queries.

Sinks written from ``foreachBatch`` put each micro-batch in its own
``batch_id=<n>`` folder and overwrite it, so a batch that is run again after
a failure or restart replaces its earlier attempt instead of adding to it.
Together with the query checkpoint this gives exactly-once output.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.sources.tables import read_if_written


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """``'available_now'`` drains what is there and stops; anything else is a processing-time interval."""
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run(queries: list[StreamingQuery], timeout_s: float | None = None, done: Callable[[], bool] | None = None) -> None:
    """Wait for the queries to finish (``available_now``), until ``timeout_s`` or until ``done``, then stop them.

    As soon as one query fails the others are stopped too and the error is raised.
    """
    end = time.monotonic() + timeout_s if timeout_s is not None else math.inf
    try:
        while any(q.isActive for q in queries) and not any(q.exception() for q in queries) and time.monotonic() < end \
                and not (done and done()):
            next((q for q in queries if q.isActive), queries[0]).awaitTermination(min(1, max(end - time.monotonic(), 0.01)))
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {err}")


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch folders under ``root`` as one table (``batch_id`` included); empty when none yet."""
    return read_if_written(spark, root, f"{schema}, batch_id bigint")


def latest_per_key(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the largest ``batch_id`` per key: the current content of an upserted table."""
    cols = [c for c in versions.columns if c not in keys and c != "batch_id"]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def carried(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """What the previous micro-batch wrote to ``root``; no rows for the first one.

    A job that writes its open state here with every batch reads one folder
    per batch, however many came before, and finds the same state again when a
    batch is repeated. Folders older than the last two may be deleted at any time.
    """
    return read_if_written(spark, batch_path(root, batch_id - 1), schema)


def largest(times: DataFrame, column: str) -> int | None:
    """The largest timestamp of a column in epoch microseconds, or None without any.

    A number, since wild times may lie beyond what a Python datetime holds.
    """
    return times.agg(F.unix_micros(F.max(column))).first()[0]


def computed_once(func: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function that uses its micro-batch more than once, so that it is computed only once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            func(batch, batch_id)
        finally:
            batch.unpersist()
    return handle


def append_new_messages(batch: DataFrame, root: str, batch_id: int, partition: str = "topic_partition",
                        offset: str = "topic_offset", block_size: int = 1_000_000) -> None:
    """Append the batch's messages that ``root`` does not hold yet, each (partition, offset) once.

    ``root`` is laid out as ``<partition>=/offset_block=/batch_id=`` folders.
    Only the offset blocks that the batch touches are listed, and only files with
    offsets in its ranges are read to find messages that landed before (a
    handful of block ids and ranges reach the Spark
    driver), so a batch costs the same however many came before it. Earlier
    attempts of this batch id are ignored and overwritten: a replayed batch
    lands nothing twice. Exact whatever order replays arrive in.
    """
    keyed = batch.withColumn("offset_block", F.floor(F.col(offset) / F.lit(block_size)).cast("long"))
    # Ranges are cut at steps, so that a single old replay doesn't stretch one over a whole block.
    step = F.floor(F.col(offset) / F.lit(block_size / 20))
    touched = keyed.groupBy(partition, "offset_block", step).agg(F.min(offset), F.max(offset)).collect()
    blocks = sorted({f"{partition}={row[0]}/offset_block={row[1]}" for row in touched})
    in_reach = reduce(or_, (F.col(offset).between(first, last) for *_, first, last in touched), F.lit(False))
    schema = f"{offset} bigint, {partition} {batch.schema[partition].dataType.simpleString()}, batch_id bigint"
    landed = read_if_written(batch.sparkSession, root, schema, blocks).where((F.col("batch_id") < batch_id) & in_reach)
    fresh = keyed.dropDuplicates([partition, offset]).join(landed.select(partition, offset), [partition, offset], "left_anti")
    fresh.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(partition, "offset_block", "batch_id").parquet(root)
