"""Keyed state machines on streams with event-time timers (``applyInPandasWithState``).

A machine per key lives in the state between micro-batches: only its
attributes (plain values) are stored, and the machine is rebuilt around
them. New rows wait in the state until the watermark passes their time, so
the machine gets them in time order however micro-batches split them.

Calling Python for a group costs far more than a machine's step, and a feed
of orders or payments has almost as many keys as rows. Keys are therefore
hashed into a fixed number of shards, and a shard is one group of the stream:
its state holds the machines and waiting rows of its keys, and the earliest
waiting row or deadline among them is its event-time timeout.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.operators.timers import Machine


CLOCK = "_clock"
SHARD = "_shard"


def keep_late_rows(df: DataFrame, ts: str, delay: str) -> DataFrame:
    """Sets the watermark by ``ts`` without losing late rows, for :func:`run_keyed` with ``left_out``.

    Spark drops rows whose watermarked column is late. Each row is therefore
    sent twice: once with its time in that column, to move the watermark, and
    once with null there, which is never late.
    """
    times = F.array(F.lit(None).cast("timestamp"), F.col(ts))
    return df.withColumn(CLOCK, F.explode(times)).withWatermark(CLOCK, delay)


def run_keyed(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
              machine: Callable[[tuple], Machine], schema: str,
              left_out: Callable[[tuple, tuple], tuple] | None = None, shards: int = 256) -> DataFrame:
    """Run a :class:`~tidemark.operators.timers.Machine` per key over a watermarked stream.

    A key's rows reach it sorted by ``order``, whose first column is the event time in epoch
    microseconds; rows later than the watermark delay are left out, as in any watermarked operator.
    For a stream prepared by :func:`keep_late_rows`, ``left_out`` makes an output row of each of them
    from the key and the row's ``columns``.

    ``columns`` are the fields handed to ``step`` (times in epoch
    microseconds). Output rows follow ``schema``; append mode. ``shards`` is
    part of the stored state: a job keeps it for as long as its checkpoint.
    """
    names = [f.strip().split()[0] for f in schema.split(",")]
    fields = list(dict.fromkeys([*order, *columns]))
    places, width = [fields.index(c) for c in columns], len(order)

    def advance(key: tuple, known: tuple | None, new: list[tuple], watermark_ms: int, out: list[tuple]) -> tuple | None:
        """Takes a key's new rows and all that the watermark has passed; returns what to keep and its next timer."""
        m = machine(key)
        stored, waiting, reached, _ = known or ({}, [], 0, None)
        m.__dict__.update(stored)
        if left_out:
            out += [left_out(key, tuple(row[i] for i in places)) for row in new if row[0] < reached]
        waiting = sorted(waiting + [row for row in new if row[0] >= reached], key=lambda row: row[:width])
        passed = bisect_left(waiting, watermark_ms * 1000, key=lambda row: row[0])
        for row in waiting[:passed]:
            out += m.step(tuple(row[i] for i in places))
        waiting = waiting[passed:]
        due = m.deadline()
        while due is not None and due // 1000 < watermark_ms:
            out += m.on_timer(watermark_ms * 1000)
            due = m.deadline()
        timers = [t for t in (due, waiting[0][0] if waiting else None) if t is not None]
        if timers or left_out or not m.at_rest():
            return m.__dict__, waiting, watermark_ms * 1000, max(min(timers) // 1000, watermark_ms, 1) if timers else None
        return None

    def handle(shard: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = pickle.loads(state.get[0]) if state.exists else {}
        new, out = defaultdict(list), []
        if not state.hasTimedOut:
            for pdf in batches:
                if left_out:
                    pdf = pdf[pdf[CLOCK].isna()]
                for key, row in zip(zip(*[pdf[c].tolist() for c in keys]), zip(*[pdf[c].tolist() for c in fields])):
                    new[key].append(row)
        watermark_ms = state.getCurrentWatermarkMs()
        due = [key for key, known in held.items() if known[3] is not None and known[3] < watermark_ms and key not in new]
        for key in [*new, *due]:
            kept = advance(key, held.pop(key, None), new.get(key, []), watermark_ms, out)
            if kept:
                held[key] = kept
        if held:
            state.update((pickle.dumps(held),))
            timers = [known[3] for known in held.values() if known[3] is not None]
            if timers:
                state.setTimeoutTimestamp(max(min(timers), watermark_ms, 1))
        elif state.exists:
            state.remove()
        yield pd.DataFrame(out, columns=names, dtype=object)  # integers keep all their digits next to nulls

    return df.withColumn(SHARD, F.pmod(F.xxhash64(*keys), F.lit(shards))).groupBy(SHARD).applyInPandasWithState(
        handle, outputStructType=schema, stateStructType="machines binary", outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout)
