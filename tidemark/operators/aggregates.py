"""Keyed aggregates: running values in arrival order, histograms, word counts, changelogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import scan


def running_stats(df: DataFrame, keys: Sequence[str], value: str, order: str,
                  stats: Sequence[str] = ("sum", "count", "max", "min"),
                  rows_per_bucket: int = 1_000_000, order_columns: Sequence[Column] | None = None) -> DataFrame:
    """Running aggregates of ``value`` per key in ``order`` (inclusive of the current row).

    Adds ``running_<stat>`` columns. Sums are 64-bit. ``order_columns``
    refines the order (its first column must sort like ``order``). Parallel
    for hot keys (see :mod:`tidemark.operators.scan`).
    """
    bucket = scan.order_buckets(df, order, rows_per_bucket)
    specs = []
    for stat in stats:
        col = F.col(value).cast("long") if stat == "sum" else F.col(value)
        specs.append((f"running_{stat}", stat, col))
    return scan.running(df, keys, list(order_columns or [F.col(order)]), specs, bucket)


def truncating_avg(total: Column, count: Column) -> Column:
    """Integer average with the fraction truncated toward zero (``-7 / 2 = -3``)."""
    return F.call_function("div", total, count)


def running_count(df: DataFrame, keys: Sequence[str], order: str, name: str = "cnt",
                  rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Rows so far per key in ``order``, the current row included."""
    bucket = scan.order_buckets(df, order, rows_per_bucket)
    return scan.running(df, keys, [F.col(order)], [(name, "count", F.lit(1))], bucket)


def changelog(counts: DataFrame, keys: Sequence[str], count: str, cause: str) -> DataFrame:
    """A running count as changelog rows: ``+I`` for the first value, then ``-U`` and ``+U`` per update."""
    first = F.array(F.struct(F.lit("+I").alias("op"), F.col(count).alias("cnt")))
    update = F.array(F.struct(F.lit("-U").alias("op"), (F.col(count) - 1).alias("cnt")),
                     F.struct(F.lit("+U").alias("op"), F.col(count).alias("cnt")))
    rows = counts.select(cause, *keys, F.explode(F.when(F.col(count) == 1, first).otherwise(update)).alias("_c"))
    return rows.select(cause, F.col("_c.op").alias("op"), *keys, F.col("_c.cnt").alias("cnt"))


def state_changes(states: DataFrame, keys: Sequence[str], state: str, cause: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """The changes of a keyed table, from the ``state`` that each row, in ``cause`` order, leaves its key in.

    A null state means that the table has no row for the key. Returns ``cause``, ``op``, the keys and ``state``:
    ``+I`` for a new key, ``-D`` with the last state for one that leaves, ``-U`` with the old and ``+U`` with the
    new state of one that changes. Applied in order, the changes give the table.
    """
    bucket = scan.order_buckets(states, cause, rows_per_bucket)
    seen = scan.neighbors(states.select(cause, *keys, state), keys, [F.col(cause)], [state], bucket, lags=1)
    old, new = F.col(f"lag1_{state}"), F.col(state)
    change = lambda op, value: F.struct(F.lit(op).alias("op"), value.alias("state"))
    changes = (F.when(old.eqNullSafe(new), F.array().cast("array<struct<op:string,state:string>>"))
               .when(old.isNull(), F.array(change("+I", new))).when(new.isNull(), F.array(change("-D", old)))
               .otherwise(F.array(change("-U", old), change("+U", new))))
    rows = seen.select(cause, *keys, F.explode(changes).alias("_c"))
    return rows.select(cause, F.col("_c.op").alias("op"), *keys, F.col("_c.state").alias(state))


def visit_histogram(df: DataFrame, key: str, item: str, name: str = "visits") -> DataFrame:
    """Per key, a map from item to its number of rows (rows with a null key or item are left out).

    Counting happens per (key, item) with partial aggregation; only the
    final per-key map, which is the result itself, is assembled whole.
    """
    counts = df.where(F.col(key).isNotNull() & F.col(item).isNotNull()).groupBy(key, item).count()
    entries = F.array_sort(F.collect_list(F.struct(F.col(item), F.col("count"))))
    return counts.groupBy(key).agg(F.map_from_entries(entries).alias(name))


def histogram_json(histogram: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """The histogram map as a JSON object with keys in ascending code-point order."""
    ordered = F.map_from_entries(F.array_sort(F.map_entries(F.col(column))))
    return histogram.select(key, F.to_json(ordered).alias(name))


def tokens(df: DataFrame, column: str, keep: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """One row per token split on the single space character; empty tokens are dropped."""
    parts = F.split(F.col(column), " ", -1)
    nonempty = F.filter(parts, lambda t: t != "")
    if position is None:
        return df.where(F.col(column).isNotNull()).select(*keep, F.explode(nonempty).alias("word"))
    return df.where(F.col(column).isNotNull()).select(*keep, F.posexplode(nonempty).alias(position, "word"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each space-separated token over all lines."""
    return tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
