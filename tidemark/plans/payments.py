"""Payment jobs over the app and wallet feeds: joins, merges and real-time reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import floor_to, micros, ts_micros
from tidemark.operators import joins, scan
from tidemark.operators.transforms import union_all
from tidemark.session import output_dir
from tidemark.sources.tables import read_table

APP, WALLET = "app", "wallet"


def _app(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_payments")


def _wallet(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wallet_receipts")


def payment_inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every app/wallet pair sharing an order id, over the whole history."""
    app = _app(spark, base_dir).select("order_id", "payment_id", F.col("ts").alias("app_ts"))
    wallet = _wallet(spark, base_dir).select("order_id", "receipt_id", F.col("ts").alias("wallet_ts"))
    return joins.equi_join(app, wallet, ["order_id"]).select("order_id", "payment_id", "receipt_id", "app_ts",
                                                             "wallet_ts")


PAYMENT_INNER_JOIN_SQL = """
SELECT a.order_id, a.payment_id, w.receipt_id, a.ts AS app_ts, w.ts AS wallet_ts
FROM app_payments a JOIN wallet_receipts w ON a.order_id = w.order_id
"""


def payment_window_join(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """App/wallet pairs of one order that fall in the same tumbling window."""
    app = _app(spark, base_dir).select("order_id", "payment_id", F.col("ts").alias("app_ts"))
    wallet = _wallet(spark, base_dir).select("order_id", "receipt_id", F.col("ts").alias("wallet_ts"))
    return joins.window_join(app, wallet, "order_id", "app_ts", "wallet_ts", size) \
        .select("order_id", "payment_id", "receipt_id", "app_ts", "wallet_ts", "window_start")


PAYMENT_WINDOW_JOIN_SQL = """
SELECT a.order_id, a.payment_id, w.receipt_id, a.ts AS app_ts, w.ts AS wallet_ts,
       make_timestamp(floor(epoch_us(a.ts) / 5000000)::BIGINT * 5000000) AS window_start
FROM app_payments a JOIN wallet_receipts w ON a.order_id = w.order_id
 AND floor(epoch_us(a.ts) / 5000000) = floor(epoch_us(w.ts) / 5000000)
"""


def union_payment_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both feeds as one stream of payment events tagged by feed, duplicates kept."""
    app = _app(spark, base_dir).select(F.lit(APP).alias("feed"), F.col("payment_id").alias("id"), "order_id",
                                       "event_type", "ts")
    wallet = _wallet(spark, base_dir).select(F.lit(WALLET).alias("feed"), F.col("receipt_id").alias("id"),
                                             "order_id", "event_type", "ts")
    return union_all(app, wallet)


UNION_PAYMENT_FEEDS_SQL = """
SELECT 'app' AS feed, payment_id AS id, order_id, event_type, ts FROM app_payments
UNION ALL SELECT 'wallet', receipt_id, order_id, event_type, ts FROM wallet_receipts
"""

def reconcile(app: DataFrame, wallet: DataFrame, within: str | int = "5 seconds") -> DataFrame:
    """Match app payments with wallet receipts of the same order within ``within``.

    Per order, both feeds merge in time order (app first at equal times, then
    smaller id) and at most one row waits: a row of the other side within
    ``within`` of it matches it, a row of its own side replaces it, and
    otherwise it expires as ``app_only`` / ``wallet_only``.

    Only the row just before can be waiting. After a pause longer than
    ``within`` or a second row of one side, the current row waits whatever came
    before, so from there on every second row matches the one before it. Scans
    count these rows, and an order that never pauses spreads over many tasks.
    """
    window_us = micros(within)
    rows = union_all(
        app.select("order_id", F.lit(0).alias("_side"), F.col("payment_id").alias("_id"), ts_micros(F.col("ts")).alias("_t")),
        wallet.select("order_id", F.lit(1).alias("_side"), F.col("receipt_id").alias("_id"), ts_micros(F.col("ts")).alias("_t")))
    keys, order, bucket = ["order_id"], ["_t", "_side", "_id"], scan.order_buckets(rows, "_t")
    near = scan.neighbors(rows, keys, order, order, bucket, lags=1, leads=1, position="_place")
    waits_anyway = F.col("lag1__t").isNull() | (F.col("_t") - F.col("lag1__t") > window_us) | (F.col("_side") == F.col("lag1__side"))
    run = scan.running(near, keys, order, [("_from", "max", F.when(waits_anyway, F.col("_place")))], bucket)
    matched = (F.col("_place") - F.col("_from")) % 2 == 1
    expired = ~matched & (F.col("lead1__t").isNull() | (F.col("lead1__t") - F.col("_t") > window_us))

    def of(side: int, column: str) -> Column:
        return F.when(F.col("_side") == side, F.col(column)).when(matched, F.col(f"lag1_{column}"))

    first = F.when(matched, F.col("lag1__side")).otherwise(F.col("_side"))
    side = F.when(first == 0, APP).otherwise(WALLET)
    return run.where(matched | expired).select(
        "order_id", F.when(matched, "matched").otherwise(F.concat(side, F.lit("_only"))).alias("outcome"), side.alias("first_side"),
        of(0, "_id").alias("payment_id"), of(1, "_id").alias("receipt_id"),
        F.timestamp_micros(of(0, "_t")).alias("app_ts"), F.timestamp_micros(of(1, "_t")).alias("wallet_ts"))


def payment_reconcile(spark: SparkSession, base_dir: str, within: str = "5 seconds",
                      out_dir: str | None = None) -> DataFrame:
    """Reconciliation outcomes (matched, app_only, wallet_only) written to one table and returned."""
    out = out_dir or output_dir(spark, "payment_reconcile")
    reconcile(_app(spark, base_dir), _wallet(spark, base_dir), within).write.parquet(f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")


def reconcile_summary_hourly(spark: SparkSession, base_dir: str, within: str = "5 seconds") -> DataFrame:
    """Per hour of the earlier payment time: matched, app-only and wallet-only outcome counts."""
    outcomes = reconcile(_app(spark, base_dir), _wallet(spark, base_dir), within)
    first = F.least(F.col("app_ts"), F.col("wallet_ts"))
    return (outcomes.groupBy(floor_to(first, "1 hour").alias("hour_start"))
            .agg(F.count(F.when(F.col("outcome") == "matched", 1)).alias("matched"),
                 F.count(F.when(F.col("outcome") == "app_only", 1)).alias("app_only"),
                 F.count(F.when(F.col("outcome") == "wallet_only", 1)).alias("wallet_only")))
