"""Ordered per-key scans that stay parallel when one key is hot.

A running aggregate or a lag/lead over ``Window.partitionBy(key)`` sends every
row of a key to one task. When one user, sensor or producer holds a third of
the data, that task is the whole job. These helpers split each key into
buckets of its order column and work in two levels:

1. inside each (key, bucket), an ordinary window function;
2. across buckets, a small table with one row per (key, bucket) carries what
   earlier (or later) buckets contribute, and an equi-join on (key, bucket)
   brings it back.

A bucket is a range of the order column shared by all keys, so a (key,
bucket) group never holds more than the bucket's rows, however much of the
data one key owns.

The only large shuffle is the one on (key, bucket), which is balanced because a
bucket is a bounded slice of the order column. The per-bucket table is small,
and adaptive execution broadcasts it when its measured size allows.

Keys must be non-null (callers filter them first): the bucket join is a plain
equi-join so that the already partitioned row side is never shuffled again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType
BUCKET = "_scan_bucket"
ROWS_PER_BUCKET_CONF = "tidemark.scan.rowsPerBucket"
MAX_RANGES = 4096

_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _as_long(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp"))
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(column)).cast("long")
    return F.col(column).cast("long")


def order_buckets(df: DataFrame, column: str, rows_per_bucket: int = 1_000_000) -> Column | None:
    """Ranges of ``column`` that hold about ``rows_per_bucket`` rows each, numbered in its order.

    The range ends are quantiles, found as Spark's own range partitioning
    finds them: from a random sample of the values (100 per range; only the
    ends reach the Spark driver). The sample only places the ends, every row
    falls into a bucket. Wild values such as timestamps in the wrong unit
    therefore never stretch the other buckets. An input of more than MAX_RANGES
    buckets has each range cut again into equal widths. Rows with the same value
    always share a bucket.

    Returns None when the whole input fits in one bucket: the scans then run
    as one level of window functions per key. The session setting
    ``tidemark.scan.rowsPerBucket`` overrides ``rows_per_bucket`` for every
    scan of the session.
    """
    rows_per_bucket = int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, None) or rows_per_bucket)
    value = _as_long(df, column)
    probe = df.select(value.alias("_v")).where(F.col("_v").isNotNull())
    n = probe.count()
    if n <= rows_per_bucket:
        return None
    wanted = math.ceil(n / rows_per_bucket)
    ranges = min(wanted, MAX_RANGES)
    share = min(1.0, 100 * ranges / n)
    sample = probe.sample(share, seed=1) if share < 1 else probe
    quantiles = sample.agg(F.percentile_approx("_v", [i / ranges for i in range(ranges + 1)], 10 * ranges)).first()[0]
    ends = sorted(set(quantiles or [0]))
    position = _count_at_or_below(value, ends)
    pieces = math.ceil(wanted / ranges)
    if pieces == 1:
        return position
    low, high = (F.get(_long_array(ends), position.cast("int") + i) for i in (-1, 0))
    inside = F.floor((value - low).cast("double") * pieces / (high - low)).cast("long")
    return position * pieces + F.coalesce(F.least(inside, F.lit(pieces - 1)), F.lit(0))


def _long_array(values: Sequence[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _count_at_or_below(value: Column, ends: Sequence[int], fanout: int = 16) -> Column:
    """How many of the ascending ``ends`` are at most ``value``, looking at ``fanout`` of them per level."""
    step = 1
    while step * fanout < len(ends):
        step *= fanout
    found = F.lit(0)
    while step:
        level = F.slice(_long_array(ends[step - 1::step]), found * fanout + 1, fanout)
        found = found * fanout + F.size(F.filter(level, lambda end: end <= value))
        step //= fanout
    return found.cast("long")


def running(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
            aggs: Sequence[tuple[str, str, Column | str]], bucket: Column | None,
            inclusive: bool = True) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``aggs`` holds ``(name, kind, column)`` with kind one of ``sum``, ``count``,
    ``max``, ``min``. With ``inclusive=False`` the frame stops before the
    current row. ``bucket`` must be non-decreasing in ``order`` within a key.
    """
    keys = list(keys)
    hi = Window.currentRow if inclusive else -1
    if bucket is None:
        w_key = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(*order) \
            .rowsBetween(Window.unboundedPreceding, hi)
        return df.select("*", *[_AGG[kind](col).over(w_key).alias(name) for name, kind, col in aggs])
    part = [*keys, BUCKET]
    d = df.withColumn(BUCKET, bucket)
    w_local = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, hi)
    local = d.select("*", *[_AGG[kind](col).over(w_local).alias(f"_loc_{name}") for name, kind, col in aggs])
    totals = d.groupBy(*part).agg(*[_AGG[kind](col).alias(f"_tot_{name}") for name, kind, col in aggs])
    w_prev = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, *[_MERGE[kind](f"_tot_{name}").over(w_prev).alias(f"_off_{name}")
                                     for name, kind, _ in aggs])
    joined = local.join(offsets, on=part, how="left")
    out = []
    for name, kind, _ in aggs:
        off, loc = F.col(f"_off_{name}"), F.col(f"_loc_{name}")
        if kind == "count":
            value = F.coalesce(off, F.lit(0)) + F.coalesce(loc, F.lit(0))
        elif kind == "sum":
            value = F.when(off.isNull() & loc.isNull(), F.lit(None)) \
                .otherwise(F.coalesce(off, F.lit(0)) + F.coalesce(loc, F.lit(0)))
        elif kind == "max":
            value = F.greatest(off, loc)
        else:
            value = F.least(off, loc)
        out.append(value.alias(name))
    return joined.select(*[F.col(c) for c in df.columns], *out)


def neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              columns: Sequence[str], bucket: Column | None, lags: int = 0, leads: int = 0,
              position: str | None = None) -> DataFrame:
    """Add ``lag{k}_{col}`` (k = 1..lags) and ``lead{k}_{col}`` (k = 1..leads) per key in ``order``.

    Values come from the neighbouring rows of the same key even when those
    rows sit in another bucket. With ``position`` set, also add the row's
    0-based position within its key.
    """
    keys = list(keys)
    cols = list(columns)
    if bucket is None:
        w_key = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(*order)
        exprs = [F.lag(c, k).over(w_key).alias(f"lag{k}_{c}") for k in range(1, lags + 1) for c in cols]
        exprs += [F.lead(c, k).over(w_key).alias(f"lead{k}_{c}") for k in range(1, leads + 1) for c in cols]
        if position is not None:
            exprs.append((F.row_number().over(w_key) - 1).alias(position))
        return df.select("*", *exprs)
    part = [*keys, BUCKET]
    d = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*part).orderBy(*order)
    w_all = Window.partitionBy(*part)
    local_exprs = [F.row_number().over(w).alias("_rn"), F.count(F.lit(1)).over(w_all).alias("_n")]
    for k in range(1, lags + 1):
        local_exprs += [F.lag(c, k).over(w).alias(f"lag{k}_{c}") for c in cols]
    for k in range(1, leads + 1):
        local_exprs += [F.lead(c, k).over(w).alias(f"lead{k}_{c}") for c in cols]
    local = d.select("*", *local_exprs)

    row = F.struct(F.col("_rn"), *[F.col(c) for c in cols])
    edge_parts = []
    if lags:
        edge_parts.append(F.sort_array(F.collect_list(F.when(F.col("_rn") > F.col("_n") - lags, row)))
                          .alias("_tail"))
    if leads:
        edge_parts.append(F.sort_array(F.collect_list(F.when(F.col("_rn") <= leads, row))).alias("_head"))
    if position is not None:
        edge_parts.append(F.max("_n").alias("_cnt"))
    edges = local.where((F.col("_rn") > F.col("_n") - lags) | (F.col("_rn") <= leads)
                        | F.lit(position is not None)).groupBy(*part).agg(*edge_parts)
    wb = Window.partitionBy(*keys) if keys else Window.partitionBy()
    wb = wb.orderBy(BUCKET)
    ctx = [F.col(c) for c in part]
    if lags:
        prev = F.flatten(F.collect_list("_tail").over(wb.rowsBetween(-lags, -1)))
        ctx.append(prev.alias("_prev"))
    if leads:
        nxt = F.flatten(F.collect_list("_head").over(wb.rowsBetween(1, leads)))
        ctx.append(nxt.alias("_next"))
    if position is not None:
        ctx.append(F.coalesce(F.sum("_cnt").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)).alias("_before"))
    context = edges.select(*ctx)
    joined = local.join(context, on=part, how="left")

    rn, n = F.col("_rn"), F.col("_n")
    fixed = []
    for k in range(1, lags + 1):
        for c in cols:
            far = F.try_element_at(F.col("_prev"), (rn - k - 1).cast("int")).getField(c)
            fixed.append(F.when(rn > k, F.col(f"lag{k}_{c}")).otherwise(far).alias(f"lag{k}_{c}"))
    for k in range(1, leads + 1):
        for c in cols:
            far = F.try_element_at(F.col("_next"), (rn + k - n).cast("int")).getField(c)
            fixed.append(F.when(rn + k <= n, F.col(f"lead{k}_{c}")).otherwise(far).alias(f"lead{k}_{c}"))
    if position is not None:
        fixed.append((F.col("_before") + rn - 1).alias(position))
    return joined.select(*[F.col(c) for c in df.columns], *fixed)
