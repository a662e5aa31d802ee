"""Order jobs: payment deadlines, shipment interval joins and lifecycle reporting.

Deadline logic looks at the next event of the same order only (a create is
answered, restarted or timed out by what follows it), so it is a lead over
the few events of the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import floor_div, micros, ts_micros
from tidemark.operators import aggregates, joins, patterns, scan
from tidemark.session import output_dir
from tidemark.sources.tables import read_table


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_events")


def _with_next(events: DataFrame) -> DataFrame:
    w = Window.partitionBy("order_id").orderBy("ts", "event_id")
    return events.select("*", *[F.lead(c).over(w).alias(f"lead1_{c}") for c in ("event_id", "event_type", "ts")])


def order_pay_within(spark: SparkSession, base_dir: str, within: str = "5 seconds",
                     out_dir: str | None = None) -> DataFrame:
    """Creates answered by a pay before the deadline ('paid') and creates that time out ('timeout').

    Writes paid orders to ``<out>/paid`` and timeouts to the side output
    ``<out>/timeout``; returns both.
    """
    out = out_dir or output_dir(spark, "order_pay_within")
    outcomes = pay_within(_orders(spark, base_dir), within)
    outcomes.write.partitionBy("outcome").parquet(f"{out}/outcomes")
    return spark.read.schema(outcomes.schema).parquet(f"{out}/outcomes").select(
        "order_id", "create_id", F.col("outcome").cast("string"), "create_ts", "pay_id", "pay_ts")


def pay_within(events: DataFrame, within: str | int = "5 seconds") -> DataFrame:
    """Outcome of every create: 'paid' when the order's next event is a pay before the deadline,
    'timeout' when no event comes before it, nothing when another event comes first."""
    nxt = _with_next(events)
    deadline = ts_micros(F.col("ts")) + F.lit(micros(within))
    in_time = F.col("lead1_ts").isNotNull() & (ts_micros(F.col("lead1_ts")) < deadline)
    creates = nxt.where(F.col("event_type") == "create")
    outcome = (F.when(in_time & (F.col("lead1_event_type") == "pay"), "paid")
               .when(~in_time, "timeout"))
    return creates.select("order_id", F.col("event_id").alias("create_id"), outcome.alias("outcome"),
                          F.col("ts").alias("create_ts"),
                          F.when(outcome == "paid", F.col("lead1_event_id")).alias("pay_id"),
                          F.when(outcome == "paid", F.col("lead1_ts")).alias("pay_ts")) \
        .where(F.col("outcome").isNotNull())


ORDER_PAY_WITHIN_SQL = """
WITH o AS (
  SELECT order_id, event_id, event_type, ts,
         lead(event_id) OVER w AS nid, lead(event_type) OVER w AS ntype, lead(ts) OVER w AS nts
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, event_id)),
d AS (
  SELECT *, nts IS NOT NULL AND epoch_us(nts) < epoch_us(ts) + 5000000 AS in_time FROM o WHERE event_type = 'create')
SELECT order_id, event_id AS create_id, 'paid' AS outcome, ts AS create_ts, nid AS pay_id, nts AS pay_ts
FROM d WHERE in_time AND ntype = 'pay'
UNION ALL
SELECT order_id, event_id, 'timeout', ts, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMP) FROM d WHERE NOT in_time
"""


def order_timeout(spark: SparkSession, base_dir: str, within: str = "5 seconds") -> DataFrame:
    """Order timer: each create opens (or restarts) a deadline; the next event closes it as paid."""
    return order_timer(_orders(spark, base_dir), within)


def order_timer(events: DataFrame, within: str | int = "5 seconds") -> DataFrame:
    """Closes of the order timer: open_id, 'paid' or 'timeout', and the closing time."""
    nxt = _with_next(events)
    deadline_us = ts_micros(F.col("ts")) + F.lit(micros(within))
    in_time = F.col("lead1_ts").isNotNull() & (ts_micros(F.col("lead1_ts")) <= deadline_us)
    restarted = in_time & F.coalesce(F.col("lead1_event_type") == "create", F.lit(False))
    creates = nxt.where((F.col("event_type") == "create") & ~restarted)
    return creates.select("order_id", F.col("event_id").alias("open_id"),
                          F.when(in_time, "paid").otherwise("timeout").alias("outcome"),
                          F.when(in_time, F.col("lead1_ts")).otherwise(F.timestamp_micros(deadline_us))
                          .alias("close_ts"))


ORDER_TIMEOUT_SQL = """
WITH o AS (
  SELECT order_id, event_id, event_type, ts, lead(event_type) OVER w AS ntype, lead(ts) OVER w AS nts
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY ts, event_id)),
d AS (SELECT *, nts IS NOT NULL AND epoch_us(nts) <= epoch_us(ts) + 5000000 AS in_time
      FROM o WHERE event_type = 'create')
SELECT order_id, event_id AS open_id, CASE WHEN in_time THEN 'paid' ELSE 'timeout' END AS outcome,
       CASE WHEN in_time THEN nts ELSE make_timestamp(epoch_us(ts) + 5000000) END AS close_ts
FROM d WHERE NOT (in_time AND coalesce(ntype = 'create', false))
"""


def order_ship_interval_join(spark: SparkSession, base_dir: str, before: str = "1 day",
                             after: str = "1 day") -> DataFrame:
    """Each payment paired with the same order's shipments from ``before`` it to ``after`` it."""
    events = _orders(spark, base_dir)
    pays = events.where(F.col("event_type") == "pay").select(
        F.col("order_id").alias("p_order"), F.col("event_id").alias("pay_event_id"), F.col("ts").alias("pay_ts"))
    ships = events.where(F.col("event_type") == "ship").select(
        F.col("order_id").alias("s_order"), F.col("event_id").alias("ship_event_id"),
        F.col("ts").alias("ship_ts"))
    pays = pays.withColumnRenamed("p_order", "order_id")
    ships = ships.withColumnRenamed("s_order", "order_id")
    pairs = joins.interval_join(pays, ships, "order_id", "pay_ts", "ship_ts", f"-{before}", after)
    return pairs.select(pays["order_id"], "pay_event_id", "ship_event_id", "pay_ts", "ship_ts")


ORDER_SHIP_INTERVAL_JOIN_SQL = """
SELECT p.order_id, p.event_id AS pay_event_id, s.event_id AS ship_event_id, p.ts AS pay_ts, s.ts AS ship_ts
FROM order_events p JOIN order_events s ON p.order_id = s.order_id
WHERE p.event_type = 'pay' AND s.event_type = 'ship'
  AND epoch_us(s.ts) BETWEEN epoch_us(p.ts) - 86400000000 AND epoch_us(p.ts) + 86400000000
"""


def order_lifecycle_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order: first create, pay, ship and cancel times, event count and step durations."""
    events = _orders(spark, base_dir)

    def first(kind: str):
        return F.min(F.when(F.col("event_type") == kind, F.col("ts"))).alias(f"{kind}_at")

    s = events.groupBy("order_id").agg(first("create"), first("pay"), first("ship"), first("cancel"),
                                       F.count(F.lit(1)).alias("events"))
    secs = (ts_micros(F.col("pay_at")) - ts_micros(F.col("create_at"))).cast("double") / F.lit(1e6)
    hours = (ts_micros(F.col("ship_at")) - ts_micros(F.col("pay_at"))).cast("double") / F.lit(3.6e9)
    return s.select("order_id", F.col("create_at").alias("created_at"), F.col("pay_at").alias("paid_at"),
                    F.col("ship_at").alias("shipped_at"), F.col("cancel_at").alias("cancelled_at"), "events",
                    secs.alias("pay_seconds"), hours.alias("ship_hours"))


ORDER_LIFECYCLE_SUMMARY_SQL = """
SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS created_at,
       min(ts) FILTER (WHERE event_type = 'pay') AS paid_at,
       min(ts) FILTER (WHERE event_type = 'ship') AS shipped_at,
       min(ts) FILTER (WHERE event_type = 'cancel') AS cancelled_at,
       CAST(count(*) AS BIGINT) AS events,
       (epoch_us(min(ts) FILTER (WHERE event_type = 'pay')) - epoch_us(min(ts) FILTER (WHERE event_type = 'create')))
         / 1e6 AS pay_seconds,
       (epoch_us(min(ts) FILTER (WHERE event_type = 'ship')) - epoch_us(min(ts) FILTER (WHERE event_type = 'pay')))
         / 3.6e9 AS ship_hours
FROM order_events GROUP BY order_id
"""


def order_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fulfilment funnel per UTC day of creation: orders created, paid, shipped and cancelled.

    Built on :func:`order_lifecycle_summary`: an order counts on the day of
    its first create, and as paid, shipped or cancelled when it has such an
    event at all. ``paid_share`` is paid over created.
    """
    orders_ = order_lifecycle_summary(spark, base_dir).where(F.col("created_at").isNotNull())
    day = F.date_from_unix_date(floor_div(ts_micros(F.col("created_at")), 86_400_000_000).cast("int"))
    funnel = orders_.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("created"), F.count("paid_at").alias("paid"), F.count("shipped_at").alias("shipped"),
        F.count("cancelled_at").alias("cancelled"))
    return funnel.withColumn("paid_share", F.col("paid") / F.col("created"))


ORDER_FUNNEL_DAILY_SQL = """
WITH o AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c, min(ts) FILTER (WHERE event_type = 'pay') AS p,
         min(ts) FILTER (WHERE event_type = 'ship') AS s, min(ts) FILTER (WHERE event_type = 'cancel') AS x
  FROM order_events GROUP BY order_id)
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(c) / 86400000000) AS INTEGER) AS day, CAST(count(*) AS BIGINT) AS created, CAST(count(p) AS BIGINT) AS paid,
       CAST(count(s) AS BIGINT) AS shipped, CAST(count(x) AS BIGINT) AS cancelled,
       count(p) / count(*) AS paid_share
FROM o WHERE c IS NOT NULL GROUP BY 1
"""


#: How an order may move: (state, event, next state).
ORDER_TRANSITIONS = (("new", "create", "created"), ("created", "pay", "paid"), ("created", "cancel", "cancelled"),
                     ("paid", "ship", "shipped"))


def order_transition_audit(spark: SparkSession, base_dir: str,
                           transitions: Sequence[tuple[str, str, str]] = ORDER_TRANSITIONS,
                           initial: str = "new") -> DataFrame:
    """Every order event that the transition table does not allow, with the state the order was in."""
    moves = patterns.replay_transitions(_orders(spark, base_dir), ["order_id"], "ts", "event_id", "event_type",
                                        transitions, initial)
    return moves.where(F.col("next_state").isNull()).select("event_id", "order_id", "state", "event_type", "ts")


def order_payment_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's events against both payment feeds: paid without money, or money without a paid order.

    ``finding`` is the first that holds: ``no_order``, ``no_payment``,
    ``not_marked_paid`` or ``ok``. The three tables are stacked and counted in
    one aggregation.
    """
    events = _orders(spark, base_dir).select("order_id", F.lit("order").alias("feed"), "event_type")
    app, wallet = (read_table(spark, base_dir, table).select("order_id", F.lit(feed).alias("feed"),
                                                             F.lit(None).cast("string").alias("event_type"))
                   for table, feed in (("app_payments", "app"), ("wallet_receipts", "wallet")))
    rows = lambda condition: F.count(F.when(condition, 1))
    feed, kind = F.col("feed"), F.col("event_type")
    counts = events.unionByName(app).unionByName(wallet).groupBy("order_id").agg(
        rows(kind == "pay").alias("pays"), rows(kind == "ship").alias("ships"), rows(feed == "app").alias("app_rows"),
        rows(feed == "wallet").alias("wallet_rows"), rows(feed == "order").alias("_events"))
    money = F.col("app_rows") + F.col("wallet_rows") > 0
    finding = (F.when(F.col("_events") == 0, "no_order")
               .when((F.col("pays") + F.col("ships") > 0) & ~money, "no_payment")
               .when((F.col("pays") == 0) & money, "not_marked_paid").otherwise("ok"))
    return counts.withColumn("finding", finding).drop("_events")


ORDER_PAYMENT_AUDIT_SQL = """
WITH o AS (SELECT order_id, count(*) FILTER (WHERE event_type = 'pay') AS pays,
                  count(*) FILTER (WHERE event_type = 'ship') AS ships FROM order_events GROUP BY order_id),
a AS (SELECT order_id, count(*) AS n FROM app_payments GROUP BY order_id),
w AS (SELECT order_id, count(*) AS n FROM wallet_receipts GROUP BY order_id),
k AS (SELECT order_id FROM o UNION SELECT order_id FROM a UNION SELECT order_id FROM w)
SELECT k.order_id, coalesce(pays, 0) AS pays, coalesce(ships, 0) AS ships, coalesce(a.n, 0) AS app_rows,
       coalesce(w.n, 0) AS wallet_rows,
       CASE WHEN o.pays IS NULL THEN 'no_order'
            WHEN pays + ships > 0 AND a.n IS NULL AND w.n IS NULL THEN 'no_payment'
            WHEN pays = 0 AND (a.n IS NOT NULL OR w.n IS NOT NULL) THEN 'not_marked_paid' ELSE 'ok' END AS finding
FROM k LEFT JOIN o ON k.order_id IS NOT DISTINCT FROM o.order_id LEFT JOIN a ON k.order_id IS NOT DISTINCT FROM a.order_id
       LEFT JOIN w ON k.order_id IS NOT DISTINCT FROM w.order_id
"""


#: An order is open while its latest event is one of these.
OPEN_STATUS = ("create", "pay")


def open_orders_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every insert, update and deletion in the table of open orders and their status, as order events arrive.

    An order's status is its event with the latest time so far, so an event that arrives late changes nothing.
    """
    events = _orders(spark, base_dir).where(F.col("event_type").isin("create", "pay", "ship", "cancel"))
    latest = scan.running(events, ["order_id"], ["event_id"], [("latest", "max", F.struct("ts", "event_id", "event_type"))],
                          scan.order_buckets(events, "event_id"))
    status = F.col("latest.event_type")
    return aggregates.state_changes(latest.withColumn("status", F.when(status.isin(*OPEN_STATUS), status)), ["order_id"], "status", "event_id")


OPEN_ORDERS_CHANGELOG_SQL = """
WITH s AS (SELECT event_id, order_id, arg_max(event_type, (ts, event_id)) OVER (PARTITION BY order_id ORDER BY event_id) AS t
           FROM order_events WHERE event_type IN ('create', 'pay', 'ship', 'cancel')),
c AS (SELECT event_id, order_id, CASE WHEN t IN ('create', 'pay') THEN t END AS new FROM s),
d AS (SELECT *, lag(new) OVER (PARTITION BY order_id ORDER BY event_id) AS old FROM c)
SELECT event_id, '+I' AS op, order_id, new AS status FROM d WHERE old IS NULL AND new IS NOT NULL
UNION ALL SELECT event_id, '-D', order_id, old FROM d WHERE old IS NOT NULL AND new IS NULL
UNION ALL SELECT event_id, '-U', order_id, old FROM d WHERE old <> new
UNION ALL SELECT event_id, '+U', order_id, new FROM d WHERE old <> new
"""
