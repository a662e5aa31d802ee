"""Joins over event tables: equi, window, interval and as-of (control) joins.

All joins are declarative so Spark plans them as shuffle joins on the key
(with adaptive skew splitting) or, when a side's measured size is small,
as broadcast joins. The as-of join never joins on the looked-up key: it
merges both inputs in time order and carries the latest control row forward
with a bucketed running maximum, so it stays parallel whatever the sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import floor_div, micros, ts_micros
from tidemark.operators import scan


def equi_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Many-to-many join on equal keys (null keys never match)."""
    return left.join(right, on=list(on), how=how)


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                size: str | int) -> DataFrame:
    """Pairs with equal ``key`` whose timestamps fall in the same epoch-aligned tumbling window.

    The window index joins as a second equality key, so each pair is found
    by a plain hash/sort-merge join and no range condition is evaluated.
    """
    size_us = micros(size)
    lw = left.withColumn("_w", floor_div(ts_micros(F.col(left_ts)), size_us))
    rw = right.withColumn("_w", floor_div(ts_micros(F.col(right_ts)), size_us))
    joined = lw.join(rw, on=[key, "_w"], how="inner")
    return joined.withColumn("window_start", F.timestamp_micros(F.col("_w") * F.lit(size_us))).drop("_w")


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower: str | int, upper: str | int) -> DataFrame:
    """Pairs with equal ``key`` and ``left_ts + lower <= right_ts <= left_ts + upper`` (inclusive).

    ``lower`` may be negative (``'-1 day'``). The key equality drives a
    shuffle join; the bounds are evaluated per candidate pair of one key.
    """
    lo, hi = _signed_micros(lower), _signed_micros(upper)
    lt, rt = ts_micros(left[left_ts]), ts_micros(right[right_ts])
    cond = (left[key] == right[key]) & (rt >= lt + F.lit(lo)) & (rt <= lt + F.lit(hi))
    return left.join(right, on=cond, how="inner")


def _signed_micros(duration: str | int) -> int:
    if isinstance(duration, str) and duration.strip().startswith("-"):
        return -micros(duration.strip()[1:])
    return micros(duration)


#: The key of events after the last control row, whose selection has no end.
_OPEN_END = -(1 << 62)


def control_filter(events: DataFrame, control: DataFrame, value: str, ts: str, control_order: str,
                   rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Events whose ``value`` equals the control value in force at the event's ``ts``.

    A control row holds from its ``ts`` until the next control row in (``ts``, ``control_order``) order; at
    equal times the later row wins. Null or empty control values, and events before the first control row,
    pass nothing. The times in which a value holds are cut into slots of an hour (longer ones when the control
    rows span more than 100,000 hours), so that a plain join on value and slot finds the passing events, and a busy
    value held for long spreads over many tasks.
    """
    first, last = control.agg(F.min(ts_micros(F.col(ts))), F.max(ts_micros(F.col(ts)))).first()
    if first is None:
        return events.limit(0)
    width = max(micros("1 hour"), (last - first) // 100_000)
    following = scan.neighbors(control.select(value, ts, control_order), [], [F.col(ts), F.col(control_order)], [ts],
                               scan.order_buckets(control, ts, rows_per_bucket), leads=1)
    start, end = ts_micros(F.col(ts)), ts_micros(F.col(f"lead1_{ts}"))
    slots = F.when(end.isNull(), F.array(F.lit(_OPEN_END))).when(end > start, F.sequence(floor_div(start, width), floor_div(end - 1, width)))
    held = following.where((F.col(value) != "") & F.col(ts).isNotNull()).select(
        F.col(value).cast("string").alias("_held"), start.alias("_start"), end.alias("_end"), F.explode(slots).alias("_slot"))
    at = ts_micros(F.col(ts))
    slot = F.when(at >= F.lit(last), F.lit(_OPEN_END)).otherwise(floor_div(at, width))
    passing = events.withColumns({"_at": at, "_of": slot}).join(
        held, (F.col(value) == F.col("_held")) & (F.col("_of") == F.col("_slot")) & (F.col("_at") >= F.col("_start"))
        & (F.col("_end").isNull() | (F.col("_at") < F.col("_end"))))
    return passing.select(*events.columns)
