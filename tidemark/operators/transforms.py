"""Row-level transforms and physical layout: projections, filters, tokens, partitioning, unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pick fields or build nested structs (``F.struct``) per row."""
    return df.select(*columns)


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; nulls never match."""
    return df.where(F.col(column) == F.lit(value))


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` is exactly one of ``values``; each row is kept at most once."""
    return df.where(F.col(column).isin(*sorted(set(values))))


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly over ``partitions`` partitions (round robin); ``1`` gathers them."""
    return df.repartition(partitions)


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    """Tag each row with the index of the partition holding it."""
    return df.withColumn(name, F.spark_partition_id())


def partition_by_id(df: DataFrame, partitions: int, partition_id: Column) -> DataFrame:
    """Place each row in the partition named by ``partition_id`` (0-based, below ``partitions``).

    Uses a direct id partitioner: the id is the partition, with no hashing,
    so two ids never share a partition.
    """
    return df.repartitionById(partitions, partition_id)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate inputs by column name, duplicates kept."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def event_view(df: DataFrame, name: str, columns: dict[str, Column | str], ts: str,
               delay: str | None = None) -> DataFrame:
    """Select and rename ``columns`` (new name → column), mark ``ts`` as the row time, register ``name``.

    The row-time column becomes a UTC ``timestamp``; on a stream, ``delay``
    sets its watermark. Returns the registered frame.
    """
    view = df.select(*[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in columns.items()])
    view = view.withColumn(ts, F.col(ts).cast("timestamp"))
    if delay is not None and view.isStreaming:
        view = view.withWatermark(ts, delay)
    view.createOrReplaceTempView(name)
    return view


def with_event_time(df: DataFrame, ts: str, delay: str = "0 seconds") -> DataFrame:
    """Declare ``ts`` as the event time of a stream with ``delay`` of allowed out-of-orderness."""
    return df.withColumn(ts, F.col(ts).cast("timestamp")).withWatermark(ts, delay)
