"""User code as Spark operators: scalar maps, flat maps, per-partition code, folds and window functions.

Every wrapper moves rows to Python in Arrow batches (``pandas_udf``,
``mapInPandas``, ``applyInPandas``); none works a row at a time through
Spark's pickled row interface. Aggregating wrappers are built so that no
single task receives a whole key: folds run per (key, bucket) and combine
bucket results afterwards, window aggregates pre-aggregate per input
partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import floor_div, micros, ts_micros
from tidemark.operators import scan, timers


def scalar(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """A column function that applies ``func`` to each row's values, fed in Arrow batches.

    ``func`` takes one Python value per argument column (None for nulls) and
    returns one value of ``return_type``.
    """
    kind = timers.arrow_fields(f"v {return_type}").field(0).type

    @F.arrow_udf(return_type)
    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*row) for row in zip(*(c.to_pylist() for c in columns))], kind)
    return apply


def flat_map(df: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """Rows produced by ``func`` for each input row (given as a dict): zero, one or many."""
    fields = timers.arrow_fields(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield timers.arrow_rows([made for row in batch.to_pylist() for made in func(row)], fields)
    return df.mapInArrow(run, schema=schema)


def _missing(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def map_partitions(df: DataFrame, setup: Callable[[TaskContext], Any],
                   process: Callable[[Any, pd.DataFrame, TaskContext], pd.DataFrame],
                   teardown: Callable[[Any, TaskContext], pd.DataFrame | None], schema: str) -> DataFrame:
    """Run ``setup`` once per partition, ``process`` per Arrow batch, ``teardown`` at the end.

    Each gets the task context (partition id, attempt number, stage). What
    ``setup`` returns is passed to the other two; ``teardown`` may return
    final rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        resource = setup(ctx)
        for pdf in batches:
            yield process(resource, pdf, ctx)
        tail = teardown(resource, ctx)
        if tail is not None and len(tail):
            yield tail
    return df.mapInPandas(run, schema=schema)


def running_reduce(df: DataFrame, keys: Sequence[str], order: str, value: str,
                   func: Callable[[Any, Any], Any], return_type: str, name: str = "reduced",
                   rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Fold each key's values in ``order`` with an associative ``func``; every row gets the fold so far.

    ``func(a, b)`` takes and returns values of the column's type (nulls are
    skipped). Values fold first inside each (key, bucket of ``order``), then
    the buckets' totals fold in bucket order to an offset per bucket, and
    the offset folds into each row's local value. Associativity makes this
    equal to one fold from the first row, while a hot key spreads over as
    many tasks as it has buckets.
    """
    keys = list(keys)
    bucket = scan.order_buckets(df, order, rows_per_bucket)
    d = df.withColumn(scan.BUCKET, bucket if bucket is not None else F.lit(0).cast("long"))
    part = [*keys, scan.BUCKET]
    inner = d.select(*part, F.col(order).alias("_o"), F.col(value).alias("_v"))
    types = {c: d.schema[c].dataType.simpleString() for c in [*part, order]}
    part_schema = ", ".join(f"{k} {types[k]}" for k in part)

    class Fold(timers.Machine):
        """Folds rows in order and emits, per row, the fold up to it (``exclusive``: before it)."""

        def __init__(self, key: tuple, exclusive: bool):
            super().__init__(key)
            self.exclusive = exclusive
            self.acc = None

        def step(self, row: tuple) -> list[tuple]:
            tag, v = row
            before = self.acc
            if not _missing(v):
                self.acc = v if self.acc is None else func(self.acc, v)
            return [(*self.key[:-1], tag, before if self.exclusive else self.acc)]

    # Level 1: the fold so far inside each (key, bucket), streamed through sorted partitions.
    inner = d.select(*part, F.col(scan.BUCKET).alias(timers.SEGMENT), F.col(order).alias("_o"),
                     F.col(value).alias("_v"))
    local = timers.run_machines(inner, part, ["_o"], ["_o", "_v"], lambda key: Fold(key, False),
                                f"{part_schema}, _o {types[order]}, _loc {return_type}")
    totals = local.groupBy(*part).agg(F.max_by("_loc", "_o").alias("_tot"))
    # Level 2: per key, the buckets' totals folded in bucket order give each bucket's offset.
    per_key = totals.select(*part, F.lit(0).cast("long").alias(timers.SEGMENT), F.col(scan.BUCKET).alias("_b"),
                            "_tot")
    offsets = timers.run_machines(per_key, keys, ["_b"], ["_b", "_tot"], lambda key: Fold(key, True),
                                  f"{', '.join(f'{k} {types[k]}' for k in keys)}{', ' if keys else ''}"
                                  f"{scan.BUCKET} long, _off {return_type}")

    def combine(a, b):
        if a is None:
            return b
        if b is None:
            return a
        return func(a, b)

    merged = local.join(offsets, on=part, how="left").select(
        *part, F.col("_o").alias(order), scalar(combine, return_type)(F.col("_off"), F.col("_loc")).alias(name))
    return d.join(merged, on=[*part, order], how="inner").select(*df.columns, name)


def window_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size: str | int,
                     create: Callable[[], Any], add: Callable[[Any, dict], Any], merge: Callable[[Any, Any], Any],
                     result: Callable[[Any], tuple], schema: str, held: int = 10_000) -> DataFrame:
    """Tumbling-window aggregation with a user accumulator (create, add, merge, result).

    Each input partition folds its rows into one accumulator per (key,
    window) and ships it serialised; after the shuffle the few partial
    accumulators of a window are merged (a partition ships what it has whenever
    it holds ``held`` accumulators, so its memory stays bounded) and ``result`` turns the total into
    the output values. ``schema`` lists the output columns after the keys,
    ``window_start`` and ``window_end``.
    """
    keys = list(keys)
    size_us = micros(size)
    d = df.withColumn("_w", floor_div(ts_micros(F.col(ts)), size_us))
    key_schema = ", ".join(f"{k} {d.schema[k].dataType.simpleString()}" for k in keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}

        def shipped() -> pd.DataFrame:
            out = [(*k, cloudpickle.dumps(a)) for k, a in accs.items()]
            accs.clear()
            return pd.DataFrame(out, columns=[*keys, "_w", "_acc"])

        for pdf in batches:
            for row in pdf.to_dict("records"):
                k = (*[row[c] for c in keys], row["_w"])
                accs[k] = add(accs[k] if k in accs else create(), row)
            if len(accs) >= held:
                yield shipped()
        yield shipped()

    partials = d.mapInPandas(partial, schema=f"{key_schema}, _w long, _acc binary")
    out_names = [f.strip().split()[0] for f in schema.split(",")]

    def finish(gid: tuple, rows: list[dict]) -> list[tuple]:
        total = None
        for row in rows:
            acc = cloudpickle.loads(row["_acc"])
            total = acc if total is None else merge(total, acc)
        w = int(gid[-1])
        return [(*gid[:-1], w * size_us, (w + 1) * size_us, *result(total))]

    merged = stream_groups(partials, [*keys, "_w"], finish, f"{key_schema}, _ws long, _we long, {schema}")
    return merged.select(*keys, F.timestamp_micros("_ws").alias("window_start"),
                         F.timestamp_micros("_we").alias("window_end"), *out_names)


def stream_groups(df: DataFrame, group: Sequence[str], func: Callable[[tuple, list[dict]], Iterable[tuple]],
                  schema: str, sort: Sequence[str] = ()) -> DataFrame:
    """Call ``func(group_values, rows)`` once per group, ``rows`` being its rows as dicts in ``sort`` order.

    ``func`` returns output rows as tuples. Groups are hash-partitioned and
    sorted inside their partitions (by the group, then ``sort``), and each
    partition streams through one Python worker that cuts the sorted batches
    into groups; only one group's rows are held at a time, and there is no
    per-group task or frame overhead.
    """
    part = list(group)
    laid = df.repartition(*[F.col(c) for c in part]).sortWithinPartitions(*part, *sort)
    names = [f.strip().split()[0] for f in schema.split(",")]
    columns = [c for c in df.columns if c not in part]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[dict] = []
        current = None
        for pdf in batches:
            ids = list(zip(*[pdf[c].tolist() for c in part]))
            values = [[None if _missing(v) else v for v in pdf[c].tolist()] for c in columns]
            out: list[tuple] = []
            for gid, row in zip(ids, zip(*values)):
                if gid != current:
                    if current is not None:
                        out.extend(func(current, rows))
                    current, rows = gid, []
                rows.append(dict(zip(columns, row)))
            if out:
                yield pd.DataFrame(out, columns=names)
        if current is not None:
            yield pd.DataFrame(list(func(current, rows)), columns=names)

    return laid.mapInPandas(run, schema=schema)


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size: str | int,
                 func: Callable[[tuple, int, int, list[dict]], Iterable[tuple]], schema: str,
                 sort: Sequence[str] = ()) -> DataFrame:
    """Run ``func(key, window_start_us, window_end_us, rows)`` on every key and tumbling window.

    ``rows`` holds all the window's rows as dicts, in ``sort`` order;
    ``func`` returns output rows as tuples in ``schema``. A window's size is bounded by the
    key's rate times the window length, not by the key's history.
    """
    keys = list(keys)
    size_us = micros(size)
    d = df.withColumn("_w", floor_div(ts_micros(F.col(ts)), size_us))

    def per_window(gid: tuple, rows: list[dict]) -> Iterable[tuple]:
        w = int(gid[-1])
        return func(tuple(gid[:-1]), w * size_us, (w + 1) * size_us, rows)

    return stream_groups(d, [*keys, "_w"], per_window, schema, sort)


def keyed_process(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str], columns: Sequence[str],
                  machine: Callable[[tuple], timers.Machine], schema: str,
                  idle_reset: str | int | None = None) -> DataFrame:
    """Run a user :class:`~tidemark.operators.timers.Machine` per key over rows in ``order``.

    The machine keeps keyed state and sets event-time timers itself (rows
    carry their time). ``idle_reset`` declares that state and timers never
    outlive a pause that long (a state time-to-live); keys are then cut into
    independent segments at such pauses, so a hot key runs in parallel.
    """
    keys = list(keys)
    if idle_reset is None:
        seg = df.withColumn(timers.SEGMENT, F.lit(0).cast("long"))
    else:
        seg = timers.gap_segments(df, keys, ts, [F.col(c) for c in order], idle_reset)
    return timers.run_machines(seg, keys, list(order), list(columns), machine, schema)


def co_process(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str, order: str,
               columns: Sequence[str], machine: Callable[[tuple], timers.Machine], schema: str,
               idle_reset: str | int | None = None) -> DataFrame:
    """Run a user machine per key over two inputs merged in time order, sharing its state.

    Rows reach the machine as ``(side, time, order, *columns)``: side 0 for
    ``left`` and 1 for ``right``, time in epoch microseconds; at equal times
    left rows come first.
    """
    cols = [*keys, ts, order, *columns]
    merged = left.select(*cols, F.lit(0).alias("side")).unionByName(right.select(*cols, F.lit(1).alias("side")))
    merged = merged.withColumn("_t", ts_micros(F.col(ts)))
    if idle_reset is None:
        seg = merged.withColumn(timers.SEGMENT, F.lit(0).cast("long"))
    else:
        seg = timers.gap_segments(merged, list(keys), ts, [F.col(ts), F.col("side"), F.col(order)], idle_reset)
    return timers.run_machines(seg, list(keys), ["_t", "side", order], ["side", "_t", order, *columns], machine,
                               schema)
