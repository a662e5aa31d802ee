"""Event-sequence patterns over ordered keyed rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import ts_micros
from tidemark.operators import scan, timers


def consecutive(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket_column: str,
                condition: Column, times: int, carry: Sequence[str], rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Rows that end a run of ``times`` adjacent rows of one key all meeting ``condition``.

    Matches overlap (four in a row give two matches). Each match row keeps
    its own columns plus ``lag{k}_{c}`` for ``c`` in ``carry`` and k = 1 ..
    ``times - 1``: the earlier rows of the match. The lags come from a
    bucketed scan, so a key holding most rows still spreads over many tasks.
    """
    flagged = df.withColumn("_hit", condition)
    bucket = scan.order_buckets(flagged, bucket_column, rows_per_bucket)
    cols = list(dict.fromkeys(["_hit", *carry]))
    lagged = scan.neighbors(flagged, keys, order, cols, bucket, lags=times - 1)
    cond = F.col("_hit")
    for k in range(1, times):
        cond = cond & F.coalesce(F.col(f"lag{k}__hit"), F.lit(False))
    return lagged.where(cond).drop("_hit", *[f"lag{k}__hit" for k in range(1, times)])


def neighbouring_steps(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket_column: str,
                       steps: Sequence[tuple[str, Column]], carry: Sequence[str], rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Runs of neighbouring rows of one key that meet the conditions of ``steps`` (name, condition) one after the other.

    One row per match: the keys and, for every step, the columns in ``carry`` of its row as ``<name>_<column>``.
    Matches may overlap. A null condition is not met. Busy keys spread over buckets, as in :func:`consecutive`.
    """
    flags = [f"_met{i}" for i in range(len(steps))]
    flagged = df.withColumns({flag: F.coalesce(condition, F.lit(False)) for flag, (_, condition) in zip(flags, steps)})
    bucket = scan.order_buckets(flagged, bucket_column, rows_per_bucket)
    near = scan.neighbors(flagged, keys, order, [*flags[:-1], *carry], bucket, lags=len(steps) - 1)

    def at(i: int, column: str) -> Column:
        back = len(steps) - 1 - i
        return F.col(f"lag{back}_{column}" if back else column)

    matches = near.where(reduce(Column.__and__, [at(i, flag) for i, flag in enumerate(flags)]))
    return matches.select(*keys, *[at(i, c).alias(f"{name}_{c}") for i, (name, _) in enumerate(steps) for c in carry])


class _Exits(timers.Machine):
    """The state a run of events ends in, for every state it may start in."""

    def __init__(self, key: tuple, table: dict, states: Sequence[str]):
        super().__init__(key)
        self.table, self.exits = table, list(states)

    def step(self, row: tuple) -> list[tuple]:
        self.exits = [self.table.get((state, row[0]), state) for state in self.exits]
        return []

    def finish(self) -> list[tuple]:
        return [(*self.key, self.exits)]


class _Entries(timers.Machine):
    """Chains the runs of one key: the state in which each of them starts."""

    def __init__(self, key: tuple, states: Sequence[str], initial: str):
        super().__init__(key)
        self.states, self.state = states, initial

    def step(self, row: tuple) -> list[tuple]:
        entry, self.state = self.state, row[1][self.states.index(self.state)]
        return [(*self.key[:-1], row[0], entry)]


class _Replay(timers.Machine):
    """Moves through the transition table and reports every event with the state it met."""

    def __init__(self, key: tuple, table: dict):
        super().__init__(key)
        self.table, self.state = table, None

    def step(self, row: tuple) -> list[tuple]:
        event_id, t, event, entry = row
        state = self.state or entry
        reached = self.table.get((state, event))
        self.state = reached or state
        return [(*self.key[:-1], event_id, t, event, state, reached)]


def replay_transitions(df: DataFrame, keys: Sequence[str], ts: str, event_id: str, event: str,
                       transitions: Sequence[tuple[str, str, str]], initial: str,
                       rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Run a state machine per key over its events in (``ts``, ``event_id``) order.

    ``transitions`` lists (state, event, next state). Returns each event with
    the ``state`` it met and the ``next_state`` it led to; where the table has
    no entry ``next_state`` is null and the state stays.

    A busy key is not one task: its events are cut into buckets, each bucket
    is run once from every state at the same time, the exits are chained per key,
    and the buckets are then replayed in parallel from the states found.
    """
    keys = list(keys)
    table = {(state, name): reached for state, name, reached in transitions}
    states = sorted({initial, *(s for s, _, _ in transitions), *(s for _, _, s in transitions)})
    types = {c: df.schema[c].dataType.simpleString() for c in [*keys, event_id, event]}
    key_schema = ", ".join(f"{k} {types[k]}" for k in keys)
    bucket = scan.order_buckets(df, ts, rows_per_bucket)
    rows = df.select(*keys, F.col(event_id).alias("_id"), ts_micros(F.col(ts)).alias("_t"), F.col(event).alias("_e"),
                     (F.lit(0) if bucket is None else bucket).cast("long").alias(timers.SEGMENT))
    if bucket is None:
        rows = rows.withColumn("_entry", F.lit(initial))
    else:
        exits = timers.run_machines(rows, keys, ["_t", "_id"], ["_e"], lambda key: _Exits(key, table, states),
                                    f"{key_schema}, _b long, _exits array<string>")
        entries = timers.run_machines(exits.withColumn(timers.SEGMENT, F.lit(0)), keys, ["_b"], ["_b", "_exits"],
                                      lambda key: _Entries(key, states, initial),
                                      f"{key_schema}, {timers.SEGMENT} long, _entry string")
        rows = rows.join(entries, [*keys, timers.SEGMENT])
    replayed = timers.run_machines(rows, keys, ["_t", "_id"], ["_id", "_t", "_e", "_entry"],
                                   lambda key: _Replay(key, table),
                                   f"{key_schema}, {event_id} {types[event_id]}, _t long, {event} {types[event]}, "
                                   "state string, next_state string")
    return replayed.select(*keys, event_id, event, F.timestamp_micros("_t").alias(ts), "state", "next_state")
