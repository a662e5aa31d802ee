"""Timer-driven per-key state machines, split at points where their state provably resets.

A keyed process with timers (throttles, alerts, matching with deadlines) is
sequential within a key. Running it as one task per key would put a hot key's
whole history in one task, so the rows of a key are first cut into
*segments* at rows where the machine's state is known to be the same
whatever came before (for example after a pause longer than every timer).
Segments are independent: they are hash-partitioned, sorted within their
partitions and streamed through Python workers with ``mapInPandas``; only
the columns a machine needs travel to Python.

Segment boundaries come from bucketed scans (:mod:`tidemark.operators.scan`),
so finding them is itself parallel for hot keys.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.timeexpr import micros, ts_micros
from tidemark.operators import scan

SEGMENT = "_seg"


def segments(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[Column], columns: Sequence[str],
             boundary: Callable[[Callable[[str], Column]], Column], rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``_seg``: the time (epoch microseconds) at which the row's segment starts.

    Rows of a key are ordered by ``order`` (led by ``ts``). ``boundary`` gets
    a function mapping a column name to the previous row's value of it (from
    ``columns``) and returns a condition that is true where a new segment
    starts; it must ask for a pause, so that no two segments of a key start
    at the same time. A key's first row always starts one.
    """
    keys = list(keys)
    cols = list(dict.fromkeys([ts, *columns]))
    bucket = scan.order_buckets(df, ts, rows_per_bucket)
    lagged = scan.neighbors(df, keys, order, cols, bucket, lags=1)
    starts = F.col(f"lag1_{ts}").isNull() | F.coalesce(boundary(lambda c: F.col(f"lag1_{c}")), F.lit(False))
    marked = lagged.withColumn("_start", F.when(starts, ts_micros(F.col(ts))))
    marked = marked.drop(*[f"lag1_{c}" for c in cols])
    seg = scan.running(marked, keys, order, [(SEGMENT, "max", F.col("_start"))], bucket)
    return seg.drop("_start")


def gap_segments(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[Column], gap: str | int,
                 rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Segments cut where a row comes more than ``gap`` after the previous row of its key."""
    gap_us = micros(gap)
    return segments(df, keys, ts, order, [ts],
                    lambda prev: ts_micros(F.col(ts)) - ts_micros(prev(ts)) > F.lit(gap_us), rows_per_bucket)


class Machine:
    """A per-key state machine: ``step`` takes one row (a tuple), ``finish`` ends the input.

    Both return the output rows produced (tuples in the output schema).
    ``key`` starts with the key's values. The same machine runs on tables
    (:func:`run_machines`, where the end of input fires what is pending) and
    on streams (:mod:`tidemark.streaming.stateful`, where ``deadline`` is
    the next event-time timer and ``on_timer`` fires it once the watermark
    passes).
    """

    def __init__(self, key: tuple):
        self.key = key

    def step(self, row: tuple) -> list[tuple]:
        raise NotImplementedError

    def finish(self) -> list[tuple]:
        return []

    def deadline(self) -> int | None:
        """The pending timer in epoch microseconds, or None."""
        return None

    def at_rest(self) -> bool:
        """Whether nothing needs to be remembered of the key; by default when no timer is pending."""
        return self.deadline() is None

    def on_timer(self, now_us: int) -> list[tuple]:
        """Fire the pending timer; by default what the end of input would fire."""
        return self.finish()


def run_machines(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                 machine: Callable[[tuple], Machine], schema: str, batch_rows: int = 10_000) -> DataFrame:
    """Run one ``machine`` per (key, segment) over its rows in ``order``.

    Segments are hash-partitioned and sorted inside their partitions, then
    each partition streams through one Python worker as Arrow batches; a
    machine's state carries across batch boundaries, so no group is ever
    materialised as a whole and there is no per-group overhead.
    """
    part = [*keys, SEGMENT]
    fields = arrow_fields(schema)
    laid = (df.select(*part, *columns).repartition(*[F.col(c) for c in part])
            .sortWithinPartitions(*part, *order))

    def run(batches):
        current, m, out = None, None, []
        for batch in batches:
            key_cols = [batch.column(c).to_pylist() for c in part]
            row_cols = [batch.column(c).to_pylist() for c in columns]
            for key, row in zip(zip(*key_cols), zip(*row_cols)):
                if key != current:
                    if m is not None:
                        out.extend(m.finish())
                    current, m = key, machine(key)
                out.extend(m.step(row))
            if len(out) >= batch_rows:
                yield arrow_rows(out, fields)
                out = []
        if m is not None:
            out.extend(m.finish())
        yield arrow_rows(out, fields)

    return laid.mapInArrow(run, schema=schema)


def arrow_fields(schema: str) -> pa.Schema:
    """The Arrow columns of a DDL schema; to be called on the Spark driver."""
    return to_arrow_schema(StructType.fromDDL(schema))


def arrow_rows(rows: Sequence[tuple], fields: pa.Schema) -> pa.RecordBatch:
    """Tuples as an Arrow batch of the given columns; integers keep all their digits next to nulls."""
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)


class _PeriodMachine(Machine):
    """Throttle timer: the first row arms ``ts + period``; the last row at or before it is reported."""

    def __init__(self, key: tuple, period_us: int):
        super().__init__(key)
        self.period_us = period_us
        self.fire = None
        self.last = None

    def step(self, row: tuple) -> list[tuple]:
        t, rid = row
        out = []
        if self.fire is not None and t > self.fire:
            out.append((self.fire, self.last))
            self.fire = None
        if self.fire is None:
            self.fire = t + self.period_us
        self.last = rid
        return out

    def finish(self) -> list[tuple]:
        return [(self.fire, self.last)] if self.fire is not None else []


def period_firings(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, period: str | int,
                   rows_per_bucket: int = 1_000_000, report: DataFrame | None = None) -> DataFrame:
    """Throttle timers: per key, a row arms a timer at ``ts + period`` unless one is pending.

    When it fires, the latest row with ``ts`` at or before the fire time (in
    (``ts``, ``tiebreak``) order; a row exactly at the fire time is handled
    first) is reported and the timer clears; the next row arms a new one.
    Pending timers fire at the end of input. Returns that row, whole, with
    ``fire_ts`` added; ``tiebreak`` must be unique across all rows.

    The timers read ``df`` more than once. When the columns to return take work, pass them as
    ``report``, a table with the same ``tiebreak`` values: it is read once, for the rows returned.

    A pause longer than ``period`` always finds the timer cleared, so
    segments are cut there. An input of more than ``rows_per_bucket`` rows is cut
    into buckets instead, by :func:`_bucket_firings`.
    """
    keys = list(keys)
    period_us = micros(period)
    times = df.select(*keys, ts, tiebreak)
    bucket = scan.order_buckets(times, ts, rows_per_bucket)
    if bucket is None:
        times = gap_segments(times, keys, ts, [F.col(ts), F.col(tiebreak)], period, rows_per_bucket)
    else:
        times = times.withColumn(SEGMENT, bucket)
    compact = times.select(*keys, SEGMENT, ts_micros(F.col(ts)).alias("_t"), F.col(tiebreak).cast("long").alias("_id"))
    fired = (_period_machines if bucket is None else _bucket_firings)(compact, keys, period_us)
    hits = fired.select(F.col("_id").cast(df.schema[tiebreak].dataType).alias(tiebreak),
                        F.timestamp_micros("_fire").alias("fire_ts"))
    return (df if report is None else report).join(hits, on=[tiebreak], how="inner")


def _period_machines(rows: DataFrame, keys: Sequence[str], period_us: int) -> DataFrame:
    return run_machines(rows, keys, ["_t", "_id"], ["_t", "_id"], lambda key: _PeriodMachine(key, period_us), "_fire long, _id long")


class _PeriodExits(Machine):
    """Runs a bucket's timers from every time at which the first one may be armed, and tells what each run leaves pending.

    A timer of an earlier bucket fires within a period of this bucket's first row, and the next row after it arms
    the first timer here. Runs that arm a timer at the same row are equal from there on and are followed as one.
    """

    def __init__(self, key: tuple, period_us: int):
        super().__init__(key)
        self.period_us = period_us
        self.runs = deque()  # (pending fire time, times at which such a run may start), the next to fire first
        self.fired_by = self.now = self.last = None

    def step(self, row: tuple) -> list[tuple]:
        t, self.last = row
        if t == self.now:
            return []
        if self.now is None:
            self.fired_by = t + self.period_us
        starts = [t] if self.now is None or self.now < self.fired_by else []
        self.now = t
        while self.runs and self.runs[0][0] < t:
            fewer, starts = sorted((starts, self.runs.popleft()[1]), key=len)
            starts.extend(fewer)
        if starts:
            self.runs.append((t + self.period_us, starts))
        return []

    def finish(self) -> list[tuple]:
        exits = sorted((start, fire) for fire, starts in self.runs for start in starts)
        return [(*self.key, max(run)[0], fire, self.last) for fire, run in groupby(exits, key=lambda e: e[1])]


class _PeriodEntries(Machine):
    """Chains the buckets of one key: the timer pending where each of them starts, and the last row before it."""

    def __init__(self, key: tuple):
        super().__init__(key)
        self.bucket = self.entry = self.pending = self.last = None

    def step(self, row: tuple) -> list[tuple]:
        bucket, start, fire, last = row
        found = []
        if bucket != self.bucket:
            found = self._found(True)
            self.bucket, self.entry = bucket, (self.pending, self.last)
        entered = self.entry[0]
        if self.pending == entered and (entered is None or start > entered):
            self.pending = fire
        self.last = last
        return found

    def finish(self) -> list[tuple]:
        return self._found(False)

    def _found(self, goes_on: bool) -> list[tuple]:
        return [] if self.bucket is None else [(*self.key[:-1], self.bucket, *self.entry, goes_on)]


class _BucketPeriodMachine(_PeriodMachine):
    """Takes over the pending timer with its first row, and leaves its own to the key's next bucket if there is one."""

    goes_on = False

    def step(self, row: tuple) -> list[tuple]:
        t, rid, fire, goes_on = row
        if goes_on is None:
            return super().step((t, rid))
        self.fire, self.last, self.goes_on = fire, rid, goes_on
        return []

    def finish(self) -> list[tuple]:
        return [] if self.goes_on else super().finish()


def _bucket_firings(rows: DataFrame, keys: Sequence[str], period_us: int) -> DataFrame:
    """The firings of keys cut into buckets of time, with or without pauses, all buckets in parallel.

    Each bucket tells which timer it leaves pending for every timer that it may start with. These few rows are
    chained per key, and the buckets are run from the timers found.
    """
    key_schema = "".join(f"{k} {rows.schema[k].dataType.simpleString()}, " for k in keys)
    exits = run_machines(rows, keys, ["_t", "_id"], ["_t", "_id"], lambda key: _PeriodExits(key, period_us),
                         f"{key_schema}_b long, _start long, _fire long, _last long")
    entries = run_machines(exits.withColumn(SEGMENT, F.lit(0)), keys, ["_b", "_start"], ["_b", "_start", "_fire", "_last"],
                           _PeriodEntries, f"{key_schema}{SEGMENT} long, _pending long, _id long, _goes_on boolean")
    # A bucket's entry has no time, so it sorts before the rows.
    return run_machines(rows.unionByName(entries, allowMissingColumns=True), keys, ["_t", "_id"], ["_t", "_id", "_pending", "_goes_on"],
                        lambda key: _BucketPeriodMachine(key, period_us), "_fire long, _id long")
