"""Jobs on what shoppers do: a cleaned behaviour table, straight purchases, baskets and unique visitors of any period."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import patterns
from tidemark.session import output_dir
from tidemark.sources.tables import SCHEMAS, read_table

#: The last second of the year 9999; later times are in another unit.
LAST_SECOND = 253_402_300_799
#: Epoch times from here on are in milliseconds.
MILLISECONDS_FROM = 10**11
BEHAVIORS = ("pv", "cart", "fav", "buy")


def _day(ts: Column) -> Column:
    return F.date_from_unix_date(F.expr("ts div 86400").cast("int"))


def clean_behavior(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired rows, each once, and the rows that can't be used, unchanged.

    Behaviour types lose surrounding blanks and upper case, times in milliseconds become seconds. Copies
    are rows that then agree in user, item, type and time; they give one row with the first arrival number
    and the first category that any of them has. Cleaning cleaned rows changes nothing.
    """
    kind = F.translate(F.trim("behavior", F.lit(" \t\n\r")), string.ascii_uppercase, string.ascii_lowercase)
    ts = F.when(F.col("ts") >= MILLISECONDS_FROM, F.expr("ts div 1000")).otherwise(F.col("ts"))
    usable = F.coalesce(F.col("item_id").isNotNull() & kind.isin(*BEHAVIORS) & ts.between(1, MILLISECONDS_FROM - 1), F.lit(False))
    repaired = events.filter(usable).withColumns({"behavior": kind, "ts": ts})
    category_from = F.when(F.col("category_id").isNotNull(), F.col("arrival_seq"))
    clean = repaired.groupBy("user_id", "item_id", "behavior", "ts").agg(
        F.min_by("category_id", category_from).alias("category_id"), F.min("arrival_seq").alias("arrival_seq"))
    return clean.select(*events.columns), events.filter(~usable)


def behavior_clean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The behaviour log, cleaned once for all later reports.

    Writes the clean rows to ``<out>/clean`` and the unusable ones, as they came, to ``<out>/quarantine``.
    """
    out = out_dir or output_dir(spark, "behavior_clean")
    clean, unusable = clean_behavior(read_table(spark, base_dir, "user_behavior"))
    unusable.write.parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/clean")
    return spark.read.schema(SCHEMAS["user_behavior"]).parquet(f"{out}/clean")


BEHAVIOR_CLEAN_SQL = """
WITH c AS (
  SELECT arrival_seq, user_id, item_id, category_id,
         translate(trim(behavior, ' ' || chr(9) || chr(10) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS behavior,
         CASE WHEN ts >= 100000000000 THEN ts // 1000 ELSE ts END AS ts
  FROM user_behavior)
SELECT min(arrival_seq) AS arrival_seq, user_id, item_id, arg_min(category_id, arrival_seq) FILTER (WHERE category_id IS NOT NULL) AS category_id,
       behavior, ts
FROM c WHERE item_id IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy') AND ts BETWEEN 1 AND 99999999999
GROUP BY user_id, item_id, behavior, ts
"""

#: A straight purchase: each step's name and the condition that its row meets.
PURCHASE = (("view", "behavior = 'pv'"), ("cart", "behavior = 'cart'"), ("buy", "behavior = 'buy'"))


def view_cart_buy(spark: SparkSession, base_dir: str, steps: Sequence[tuple[str, str]] = PURCHASE) -> DataFrame:
    """Users who take the given steps in neighbouring actions: each step's row, and the item of the last."""
    events = read_table(spark, base_dir, "user_behavior").filter("ts IS NOT NULL")
    found = patterns.neighbouring_steps(events, ["user_id"], [F.col("ts"), F.col("arrival_seq")], "ts",
                                        [(name, F.expr(condition)) for name, condition in steps], ["arrival_seq", "item_id"])
    last = steps[-1][0]
    return found.select("user_id", *[F.col(f"{name}_arrival_seq").alias(f"{name}_seq") for name, _ in steps],
                        F.col(f"{last}_item_id").alias(f"{last}_item"))


VIEW_CART_BUY_SQL = """
SELECT user_id, view_seq, cart_seq, arrival_seq AS buy_seq, item_id AS buy_item
FROM (SELECT *, lag(behavior, 2) OVER w AS first, lag(behavior) OVER w AS second, lag(arrival_seq, 2) OVER w AS view_seq,
             lag(arrival_seq) OVER w AS cart_seq
      FROM user_behavior WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, arrival_seq))
WHERE first = 'pv' AND second = 'cart' AND behavior = 'buy'
"""


def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of items that one user bought on one day, and how much more often than chance would have it.

    ``lift`` compares the baskets that hold both items with what two independent items of the same
    popularity would share; above 1 they go together.
    """
    bought = read_table(spark, base_dir, "user_behavior").filter(
        (F.col("behavior") == "buy") & F.col("item_id").isNotNull() & F.col("ts").between(0, LAST_SECOND))
    baskets = bought.select("user_id", _day(F.col("ts")).alias("day"), F.col("item_id").alias("item")).distinct()
    number = baskets.select("user_id", "day").distinct().count()
    sizes = baskets.groupBy("item").agg(F.count("*").alias("baskets"))
    a, b = (baskets.withColumnRenamed("item", f"item_{side}") for side in "ab")
    pairs = a.join(b, ["user_id", "day"]).filter("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("item").alias(f"item_{side}"), F.col("baskets").alias(f"{side}_baskets")), f"item_{side}")
    lift = F.col("baskets") * F.lit(float(number)) / (F.col("a_baskets") * F.col("b_baskets"))
    return pairs.select("item_a", "item_b", "baskets", "a_baskets", "b_baskets", lift.alias("lift"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, ts // 86400 AS day, item_id FROM user_behavior
           WHERE behavior = 'buy' AND item_id IS NOT NULL AND ts BETWEEN 0 AND 253402300799),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, day FROM b)),
s AS (SELECT item_id, count(*) AS c FROM b GROUP BY item_id),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS baskets
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id < y.item_id GROUP BY ALL)
SELECT item_a, item_b, baskets, sa.c AS a_baskets, sb.c AS b_baskets, baskets * n / (sa.c * sb.c) AS lift
FROM p JOIN s sa ON item_a = sa.item_id JOIN s sb ON item_b = sb.item_id, n
"""


def hourly_visitors(views: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """``hour`` (hours since 1970) and ``visitors``, a HyperLogLog sketch of the users who viewed a page in it.

    Sketches merge without counting a user twice. With 2 ** 15 registers an estimate is off by 0.6% typically.
    """
    return views.groupBy(F.expr("ts div 3600").alias("hour")).agg(F.hll_sketch_agg("user_id", F.lit(sketch_bits)).alias("visitors"))


def visitors_by_period(hours: DataFrame) -> DataFrame:
    """Unique visitors per UTC day and per week from Monday, from the sketches of :func:`hourly_visitors` alone."""
    day = F.date_from_unix_date(F.expr("hour div 24").cast("int"))
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start"))
                        for name, start in (("day", day), ("week", F.trunc(day, "week")))])
    rows = hours.select("visitors", F.inline(periods))
    return rows.groupBy("period", "period_start").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("uv_approx"))


def visitor_rollup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily and weekly visitors; the hourly sketches are stored in ``<out>/hourly_visitors`` for longer periods to come."""
    path = f"{out_dir or output_dir(spark, 'visitor_rollup')}/hourly_visitors"
    views = read_table(spark, base_dir, "user_behavior").filter((F.col("behavior") == "pv") & F.col("ts").between(0, LAST_SECOND))
    hourly_visitors(views).write.parquet(path)
    return visitors_by_period(spark.read.schema("hour bigint, visitors binary").parquet(path))
