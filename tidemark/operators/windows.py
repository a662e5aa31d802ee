"""Event-time and processing-time windows: tumbling, sliding and sessions.

Windows are epoch-aligned ``[start, start + size)``. Processing-time windows
are the same operators applied to a recorded arrival-time column, so batch
reruns give the same answer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import floor_div, floor_to, micros, plus, ts_micros
from tidemark.operators import scan


def window_start(ts: Column, size: str | int) -> Column:
    """Epoch-aligned start of the tumbling window holding ``ts``."""
    return floor_to(ts, size)


def tumbling_count(df: DataFrame, keys: Sequence[str], ts: str, size: str | int,
                   name: str = "cnt") -> DataFrame:
    """Rows per key per tumbling window; empty windows give no row."""
    start = window_start(F.col(ts), size)
    return (df.groupBy(*keys, start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias(name))
            .select(*keys, "window_start", plus(F.col("window_start"), size).alias("window_end"), name))


def spread_tasks(rows: DataFrame, rows_per_task: int = 250_000) -> int:
    """How many tasks spread the slice counts of ``rows`` over their windows, so that a task's share doesn't grow with the table."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / rows_per_task))


def sliding_count(df: DataFrame, keys: Sequence[str], ts: str, size: str | int, slide: str | int,
                  name: str = "cnt") -> DataFrame:
    """Rows per key in windows of ``size`` sliding by ``slide``.

    Counts first per (key, slide slice) with map-side partial aggregation, then
    spreads each slice count to the ``size / slide`` windows that contain it.
    Raw rows are never copied per window, and only the slice counts (not the
    spread) cross the network a second time.
    """
    size_us, slide_us = micros(size), micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    per = size_us // slide_us
    slices = (df.groupBy(*keys, floor_div(ts_micros(F.col(ts)), slide_us).alias("_slice"))
              .agg(F.count(F.lit(1)).alias("_c")))
    if keys:
        # Slice counts are few per key (one per non-empty slice), so placing them by key alone is
        # safe even for a hot key, and lets the spread and the window sums run without a shuffle.
        slices = slices.repartition(spread_tasks(df), *keys)
    spread = slices.select(*keys, "_c", F.explode(F.sequence(F.col("_slice") - F.lit(per - 1), F.col("_slice")))
                           .alias("_w"))
    return (spread.groupBy(*keys, "_w").agg(F.sum("_c").alias(name))
            .select(*keys, F.timestamp_micros(F.col("_w") * F.lit(slide_us)).alias("window_start"),
                    F.timestamp_micros(F.col("_w") * F.lit(slide_us) + F.lit(size_us)).alias("window_end"),
                    name))


def window_members(df: DataFrame, keys: Sequence[str], ts: str, size: str | int, member: str,
                   order: str, sep: str = ",") -> DataFrame:
    """Count plus the members of each tumbling window joined by ``sep`` in ``order``.

    Null members count but are left out of the list. The list of one window
    is inherently whole; its length is the window's row count.
    """
    start = window_start(F.col(ts), size)
    grouped = df.groupBy(*keys, start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sort_array(F.collect_list(F.when(F.col(member).isNotNull(),
                                           F.struct(F.col(order), F.col(member))))).alias("_m"))
    return grouped.select(*keys, "window_start", plus(F.col("window_start"), size).alias("window_end"), "cnt",
                          F.array_join(F.transform("_m", lambda s: s.getField(member)), sep).alias("members"))


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, gap: str | int, tiebreak: str,
               rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Gap sessions per key: a session ends when the next row is more than ``gap`` later.

    Returns ``session_start`` (first ts), ``session_end`` (last ts + gap) and
    ``cnt``. Rows exactly ``gap`` apart stay together. Parallel even for a hot
    key: the previous timestamp and the session start are bucketed running
    maxima rather than one window over the whole key.
    """
    gap_us = micros(gap)
    base = df.select(*keys, ts, tiebreak)
    bucket = scan.order_buckets(base, ts, rows_per_bucket)
    order = [F.col(ts), F.col(tiebreak)]
    prev = scan.running(base, keys, order, [("_prev", "max", F.col(ts))], bucket, inclusive=False)
    starts = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull()
                         | (ts_micros(F.col(ts)) - ts_micros(F.col("_prev")) > F.lit(gap_us)),
                         F.col(ts)))
    labelled = scan.running(starts, keys, order, [("session_start", "max", F.col("_start"))], bucket)
    return (labelled.groupBy(*keys, "session_start")
            .agg(F.max(ts).alias("_last"), F.count(F.lit(1)).alias("cnt"))
            .select(*keys, "session_start", plus(F.col("_last"), gap).alias("session_end"), "cnt"))


def early_window_counts(df: DataFrame, ts: str, size: str | int, tick: str | int = "1 second") -> DataFrame:
    """Global tumbling windows that report their running count at every whole tick.

    For a window whose earliest row is at ``f``, ticks are the multiples of
    ``tick`` strictly after ``f`` and strictly before the window end; each
    gives ``cnt`` = rows with ``ts <= tick``. A final row at the window end
    (``is_final``) carries the total. Rows are counted per tick first; the
    running sum of those counts then holds until the next tick that has rows.
    """
    size_us, tick_us = micros(size), micros(tick)
    t = ts_micros(F.col(ts))
    start = floor_div(t, size_us) * F.lit(size_us)
    # A row counts from the first tick at or after it.
    due = -floor_div(-t, tick_us) * F.lit(tick_us)
    per_tick = df.groupBy(start.alias("_ws"), due.alias("_due")).agg(
        F.count(F.lit(1)).alias("_c"), F.min(t).alias("_f"))
    w = Window.partitionBy("_ws").orderBy("_due")
    end = F.col("_ws") + F.lit(size_us)
    running = per_tick.select(
        "_ws", F.sum("_c").over(w).alias("cnt"),
        # A window whose earliest row lies exactly on a tick reports from the next one.
        F.when((F.row_number().over(w) == 1) & (F.col("_f") == F.col("_due")), F.col("_due") + F.lit(tick_us))
        .otherwise(F.col("_due")).alias("_from"),
        F.coalesce(F.lead("_due").over(w) - F.lit(tick_us), end).alias("_to"))
    ticks = running.where(F.col("_from") <= F.col("_to")).select(
        "_ws", "cnt", F.explode(F.sequence("_from", "_to", F.lit(tick_us))).alias("_tick"))
    return ticks.select(F.timestamp_micros("_ws").alias("window_start"), F.timestamp_micros(end).alias("window_end"),
                        F.timestamp_micros("_tick").alias("tick"), "cnt", (F.col("_tick") == end).alias("is_final"))
