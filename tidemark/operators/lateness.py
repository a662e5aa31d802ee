"""Watermarks and late data, replayed exactly over a table in arrival order.

For a row, ``M`` is the largest event time among all rows that arrived before
it (undefined for the first row). A source with out-of-orderness ``delay``
emits the watermark ``M - delay - 1 ms``; a row is late when its event time
is strictly below the watermark it meets. Batch replay gives the exact
definition; streams agree with it up to micro-batch granularity.

``M`` is a global running maximum in arrival order, computed with bucketed
scans (:mod:`tidemark.operators.scan`), so no step funnels the table into a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import diff_millis, floor_div, micros, ts_micros
from tidemark.operators import scan


def with_max_before(df: DataFrame, ts: str, order: str, name: str = "max_before",
                    rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``name``: the largest ``ts`` over rows earlier in ``order`` (null for the first)."""
    bucket = scan.order_buckets(df, order, rows_per_bucket)
    return scan.running(df, [], [F.col(order)], [(name, "max", F.col(ts))], bucket, inclusive=False)


def watermark_trace(df: DataFrame, ts: str, order: str, delay: str | int = "5 seconds") -> DataFrame:
    """Each row with the watermark it meets and how far behind it is (ms, 0 when on time)."""
    m = with_max_before(df, ts, order, "_m")
    wm = F.timestamp_micros(ts_micros(F.col("_m")) - F.lit(micros(delay) + 1_000))
    out = m.withColumn("watermark", wm)
    late_ms = F.when(F.col(ts) < F.col("watermark"), diff_millis(F.col("watermark"), F.col(ts))).otherwise(0)
    return out.withColumn("lateness_ms", late_ms.cast("long")).drop("_m")


def label_late(df: DataFrame, ts: str, order: str, delay: str | int = 0, carried: int | None = None) -> DataFrame:
    """Add ``is_late`` (never null) and ``max_before``.

    ``carried`` is the largest event time (epoch microseconds) of rows before
    ``df``, for example earlier micro-batches of a stream, or None.
    """
    m = with_max_before(df, ts, order, "max_before")
    if carried is not None:
        m = m.withColumn("max_before", F.greatest(F.col("max_before"), F.timestamp_micros(F.lit(carried))))
    wm = F.timestamp_micros(ts_micros(F.col("max_before")) - F.lit(micros(delay) + 1_000))
    return m.withColumn("is_late", F.coalesce(F.col(ts) < wm, F.lit(False)))


def window_late_rows(df: DataFrame, keys: Sequence[str], ts: str, order: str, size: str | int,
                     counted: F.Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Tumbling counts that accept rows while their window is open.

    A row whose window end is at most ``M`` has a closed window and is
    diverted. Returns ``(counts, diverted)``. Rows failing ``counted`` (for
    example a null key) still move ``M`` but are neither counted nor diverted.
    """
    size_us = micros(size)
    m = with_max_before(df, ts, order, "_m")
    start_us = floor_div(ts_micros(F.col(ts)), size_us) * F.lit(size_us)
    tagged = m.withColumn("_ws", start_us).withColumn(
        "_closed", F.coalesce(start_us + F.lit(size_us) <= ts_micros(F.col("_m")), F.lit(False)))
    if counted is not None:
        tagged = tagged.where(counted)
    counts = (tagged.where(~F.col("_closed")).groupBy(*keys, "_ws").agg(F.count(F.lit(1)).alias("cnt"))
              .select(*keys, F.timestamp_micros("_ws").alias("window_start"),
                      F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"), "cnt"))
    diverted = tagged.where(F.col("_closed")).drop("_m", "_ws", "_closed")
    return counts, diverted


def allowed_lateness(df: DataFrame, keys: Sequence[str], ts: str, order: str, size: str | int,
                     lateness: str | int, counted: F.Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Tumbling windows that fire on time, re-fire per late row within ``lateness``, then divert.

    Returns ``(firings, diverted)``. ``firings`` has one row per firing with
    ``revision`` (0 for the first) and ``cnt`` (the window's counted rows up
    to that firing). A window first fires after the first row, in arrival
    order, whose event time reaches its end, or at end of input.
    """
    size_us, late_us = micros(size), micros(lateness)
    m = with_max_before(df, ts, order, "_m")
    tagged = m.withColumn("_slot", floor_div(ts_micros(F.col(ts)), size_us))
    # The first arrival whose event time reaches the end of slot k is the
    # smallest arrival among rows of later slots: an exclusive suffix minimum
    # over the slot table (one row per non-empty slot; every window's slot is
    # in it because the window holds rows).
    first_in_slot = df.groupBy(floor_div(ts_micros(F.col(ts)), size_us).alias("_slot")) \
        .agg(F.min(order).alias("_first")).withColumn("_desc", -F.col("_slot"))
    closing = scan.running(first_in_slot, [], [F.col("_desc")], [("_close", "min", F.col("_first"))],
                           scan.order_buckets(first_in_slot, "_desc"), inclusive=False).select("_slot", "_close")
    if counted is not None:
        tagged = tagged.where(counted)
    diverted_flag = F.coalesce((F.col("_slot") + 1) * F.lit(size_us) + F.lit(late_us)
                               <= ts_micros(F.col("_m")), F.lit(False))
    tagged = tagged.withColumn("_diverted", diverted_flag)
    kept = tagged.where(~F.col("_diverted")).select(*keys, "_slot", F.col(order).alias("_id"))
    before_close = F.col("_close").isNull() | (F.col("_id") < F.col("_close"))
    fired = (kept.join(closing, "_slot", "left").groupBy(*keys, "_slot")
             .agg(F.count(F.lit(1)).alias("_total"), F.count(F.when(before_close, 1)).alias("_j0")))
    base = F.greatest(F.col("_j0"), F.lit(1))
    firings = (fired.select(*keys, "_slot", base.alias("_base"),
                            F.explode(F.sequence(base, F.col("_total"))).alias("cnt"))
               .select(*keys, F.timestamp_micros(F.col("_slot") * F.lit(size_us)).alias("window_start"),
                       F.timestamp_micros((F.col("_slot") + 1) * F.lit(size_us)).alias("window_end"),
                       (F.col("cnt") - F.col("_base")).cast("int").alias("revision"), "cnt"))
    diverted = tagged.where(F.col("_diverted")).drop("_m", "_slot", "_diverted")
    return firings, diverted
