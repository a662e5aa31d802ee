"""Streaming payment reconciliation, order payment deadlines and overdue shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import micros
from tidemark.sources.tables import stream_table
from tidemark.streaming import sinks
from tidemark.operators.timers import Machine
from tidemark.plans.payments import APP, WALLET
from tidemark.streaming.stateful import run_keyed

OUTCOME_SCHEMA = ("order_id string, outcome string, first_side string, payment_id long, receipt_id long, "
                  "app_us long, wallet_us long")


class ReconcileMachine(Machine):
    """Payment matching for one order (rows in time order, app first, then id; times in microseconds).

    It follows the rule of :func:`tidemark.plans.payments.reconcile`.
    """

    def __init__(self, key: tuple, window_us: int):
        super().__init__(key)
        self.window_us = window_us
        self.pending = None

    def _emit(self, outcome, first, app, wallet):
        return (self.key[0], outcome, first, app[1] if app else None, wallet[1] if wallet else None,
                app[0] if app else None, wallet[0] if wallet else None)

    def _expire(self, p):
        return self._emit("app_only", APP, p, None) if p[2] == 0 else self._emit("wallet_only", WALLET, None, p)

    def step(self, row: tuple) -> list[tuple]:
        t, side, rid = row
        out = []
        p = self.pending
        if p is not None and t > p[0] + self.window_us:
            out.append(self._expire(p))
            p = None
        if p is None or p[2] == side:
            self.pending = (t, rid, side)
        else:
            app, wallet = (p, (t, rid, side)) if p[2] == 0 else ((t, rid, side), p)
            out.append(self._emit("matched", APP if p[2] == 0 else WALLET, app, wallet))
            self.pending = None
        return out

    def finish(self) -> list[tuple]:
        out = [self._expire(self.pending)] if self.pending is not None else []
        self.pending = None
        return out

    def deadline(self) -> int | None:
        return None if self.pending is None else self.pending[0] + self.window_us


def _payments(spark: SparkSession, app_source: str, wallet_source: str, max_files: int | None,
              delay: str) -> DataFrame:
    app = stream_table(spark, app_source, "app_payments", max_files).select(
        "order_id", F.lit(0).alias("side"), F.col("payment_id").alias("rid"), "ts")
    wallet = stream_table(spark, wallet_source, "wallet_receipts", max_files).select(
        "order_id", F.lit(1).alias("side"), F.col("receipt_id").alias("rid"), "ts")
    # A watermark on each feed: the slower one holds back the time at which rows count as late.
    return app.withWatermark("ts", delay).unionByName(wallet.withWatermark("ts", delay)).withColumn("t", F.unix_micros("ts"))


def payment_reconcile_stream(spark: SparkSession, app_source: str, wallet_source: str, out: str, checkpoint: str,
                             within: str = "5 seconds", delay: str = "10 seconds", trigger: str = "available_now",
                             max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Reconcile both feeds continuously: matches as they happen, expiries when the watermark passes them.

    The watermark allows ``delay`` of out-of-order arrival across the two
    feeds; each order's pending payment and its expiry timer live in the
    group state. Outcomes are appended to ``<out>/outcomes``.
    """
    window_us = micros(within)
    rows = _payments(spark, app_source, wallet_source, max_files_per_trigger, delay)
    outcomes = run_keyed(rows, ["order_id"], ["t", "side", "rid"], ["t", "side", "rid"],
                         lambda key: ReconcileMachine(key, window_us), OUTCOME_SCHEMA)
    result = outcomes.select("order_id", "outcome", "first_side", "payment_id", "receipt_id",
                             F.timestamp_micros("app_us").alias("app_ts"),
                             F.timestamp_micros("wallet_us").alias("wallet_ts"))
    writer = result.writeStream.format("parquet").option("path", f"{out}/outcomes") \
        .option("checkpointLocation", f"{checkpoint}/outcomes").outputMode("append")
    sinks.run([sinks.with_trigger(writer, trigger).start()], timeout_s)
    return spark.read.schema("order_id string, outcome string, first_side string, payment_id bigint, "
                             "receipt_id bigint, app_ts timestamp, wallet_ts timestamp").parquet(f"{out}/outcomes")


class PayWithinStream(Machine):
    """A create waits for the order's next event: a pay before the deadline is 'paid', none is 'timeout'."""

    def __init__(self, key: tuple, within_us: int):
        super().__init__(key)
        self.within_us = within_us
        self.create = None

    def _timeout(self) -> tuple:
        t, cid = self.create
        self.create = None
        return (self.key[0], cid, "timeout", t, None, None)

    def step(self, row: tuple) -> list[tuple]:
        t, eid, kind = row
        out = []
        if self.create is not None:
            if t < self.create[0] + self.within_us:
                if kind == "pay":
                    out.append((self.key[0], self.create[1], "paid", self.create[0], eid, t))
                self.create = None
            else:
                out.append(self._timeout())
        if kind == "create":
            self.create = (t, eid)
        return out

    def deadline(self) -> int | None:
        return None if self.create is None else self.create[0] + self.within_us

    def on_timer(self, now_us: int) -> list[tuple]:
        return [self._timeout()] if self.create is not None else []


def order_pay_within_stream(spark: SparkSession, source: str, out: str, checkpoint: str, within: str = "5 seconds",
                            delay: str = "10 seconds", trigger: str = "available_now",
                            max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """The paid-or-timeout order pattern on the order stream; timeouts fire as the watermark passes deadlines.

    Paid orders go to ``<out>/outcome=paid`` and timeouts to the side output
    ``<out>/outcome=timeout``; returns both.
    """
    within_us = micros(within)
    events = stream_table(spark, source, "order_events", max_files_per_trigger).withWatermark("ts", delay) \
        .withColumn("t", F.unix_micros("ts"))
    outcomes = run_keyed(events, ["order_id"], ["t", "event_id"], ["t", "event_id", "event_type"],
                         lambda key: PayWithinStream(key, within_us),
                         "order_id string, create_id long, outcome string, create_us long, pay_id long, pay_us long")
    result = outcomes.select("order_id", "create_id", "outcome", F.timestamp_micros("create_us").alias("create_ts"),
                             "pay_id", F.timestamp_micros("pay_us").alias("pay_ts"))
    writer = result.writeStream.format("parquet").partitionBy("outcome").option("path", f"{out}/outcomes") \
        .option("checkpointLocation", f"{checkpoint}/outcomes").outputMode("append")
    sinks.run([sinks.with_trigger(writer, trigger).start()], timeout_s)
    return spark.read.schema(result.schema).parquet(f"{out}/outcomes").select(
        "order_id", "create_id", F.col("outcome").cast("string"), "create_ts", "pay_id", "pay_ts")


def overdue_shipments_stream(spark: SparkSession, source: str, out: str, checkpoint: str, within: str = "1 day",
                             delay: str = "5 seconds", trigger: str = "available_now",
                             max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Payments with the shipments of the same order up to ``within`` before or after them, and payments without any.

    Both sides are streams with a watermark ``delay`` behind their latest event. Pairs come at once; a payment is overdue, and its row has no
    shipment, when both watermarks have passed the last moment for one. Appended to ``<out>/shipments``.
    """
    def events(kind: str) -> DataFrame:
        rows = stream_table(spark, source, "order_events", max_files_per_trigger).where(F.col("event_type") == kind)
        return rows.select(F.col("order_id").alias(f"{kind}_order"), F.col("event_id").alias(f"{kind}_event_id"),
                           F.col("ts").alias(f"{kind}_ts")).withWatermark(f"{kind}_ts", delay)

    near = F.expr(f"pay_order = ship_order AND ship_ts >= pay_ts - INTERVAL {within} AND ship_ts <= pay_ts + INTERVAL {within}")
    result = events("pay").join(events("ship"), near, "leftOuter").select(
        F.col("pay_order").alias("order_id"), "pay_event_id", "pay_ts", "ship_event_id", "ship_ts")
    writer = result.writeStream.format("parquet").option("path", f"{out}/shipments") \
        .option("checkpointLocation", f"{checkpoint}/shipments").outputMode("append")
    sinks.run([sinks.with_trigger(writer, trigger).start()], timeout_s)
    return spark.read.schema(result.schema).parquet(f"{out}/shipments")
