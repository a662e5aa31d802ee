"""Jobs over the integer feed: running aggregates per producer, throttled reports, custom routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates, ranking, timers
from tidemark.session import output_dir
from tidemark.sources.tables import read_table


def _values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows with a value; nulls carry nothing to aggregate."""
    return read_table(spark, base_dir, "int_feed").where(F.col("value").isNotNull())


def _running(spark: SparkSession, base_dir: str, stats: tuple[str, ...], keyed: bool = True) -> DataFrame:
    rows = _values(spark, base_dir).select("seq", "source", "value")
    return aggregates.running_stats(rows, ["source"] if keyed else [], "value", "seq", stats)


def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer, the 64-bit running sum of values in arrival order."""
    return _running(spark, base_dir, ("sum",)).select("seq", "source", "value", "running_sum")


def running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer, the largest value so far."""
    return _running(spark, base_dir, ("max",)).select("seq", "source", "value", "running_max")


def running_min_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer, the smallest and largest values so far."""
    return _running(spark, base_dir, ("min", "max")).select("seq", "source", "value", "running_min", "running_max")


def running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer, running sum and count, and their quotient truncated toward zero."""
    r = _running(spark, base_dir, ("sum", "count"))
    return r.select("seq", "source", "value", "running_sum", "running_count",
                    aggregates.truncating_avg(F.col("running_sum"), F.col("running_count")).alias("running_avg"))


def running_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-feed running max, min, sum, count and truncated average after every value."""
    r = _running(spark, base_dir, ("max", "min", "sum", "count"), keyed=False)
    return r.select("seq", "value", F.col("running_max").alias("max"), F.col("running_min").alias("min"),
                    F.col("running_sum").alias("sum"), F.col("running_count").alias("count"),
                    aggregates.truncating_avg(F.col("running_sum"), F.col("running_count")).alias("avg"))


def _running_sql(stats: str, partition: str = "PARTITION BY source") -> str:
    return f"""
SELECT seq, {stats} FROM (
  SELECT seq, source, value,
         CAST(sum(value) OVER w AS BIGINT) AS s, CAST(count(*) OVER w AS BIGINT) AS c,
         max(value) OVER w AS mx, min(value) OVER w AS mn
  FROM int_feed WHERE value IS NOT NULL
  WINDOW w AS ({partition} ORDER BY seq ROWS UNBOUNDED PRECEDING))
"""


RUNNING_SUM_SQL = _running_sql("source, value, s AS running_sum")
RUNNING_MAX_SQL = _running_sql("source, value, mx AS running_max")
RUNNING_MIN_MAX_SQL = _running_sql("source, value, mn AS running_min, mx AS running_max")
RUNNING_AVG_SQL = _running_sql("source, value, s AS running_sum, c AS running_count, "
                               "CAST(trunc(s / c) AS BIGINT) AS running_avg")
RUNNING_STATS_SQL = _running_sql("value, mx AS max, mn AS min, s AS sum, c AS count, "
                                 "CAST(trunc(s / c) AS BIGINT) AS avg", partition="")


def sorted_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer, every non-null value ascending with duplicates kept."""
    return ranking.sorted_history(_values(spark, base_dir), ["source"], "value")


SORTED_HISTORY_SQL = """
SELECT source, list_sort(list(value)) AS sorted_values, CAST(count(*) AS BIGINT) AS n
FROM int_feed WHERE value IS NOT NULL GROUP BY source
"""


def sorted_history_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every value, the producer's sorted history so far, told by what the value changes in it.

    ``position`` is the place, from 0, at which the value enters the history, after equal ones, and ``history_size`` the history's length
    with it. Inserting a producer's values at these places in ``seq`` order gives every history; written
    out whole, they would grow with the square of the feed.
    """
    placed = ranking.insert_positions(_values(spark, base_dir), ["source"], "seq", "value")
    return aggregates.running_count(placed, ["source"], "seq", "history_size").select("seq", "source", "value", "position", "history_size")


SORTED_HISTORY_TRACE_SQL = """
SELECT seq, source, value, (SELECT count(*) FROM int_feed e WHERE e.source = f.source AND e.seq < f.seq AND e.value <= f.value) AS position,
       count(*) OVER (PARTITION BY source ORDER BY seq) AS history_size
FROM int_feed f WHERE value IS NOT NULL
"""


def throttled_stats(spark: SparkSession, base_dir: str, period: str = "10 seconds") -> DataFrame:
    """Per producer, all-history statistics reported at most once per period that starts at a value."""
    rows = _values(spark, base_dir).select("seq", "source", "value", "ts")
    stats = aggregates.running_stats(rows, ["source"], "value", "ts", ("max", "min", "sum", "count"),
                                     order_columns=[F.col("ts"), F.col("seq")])
    fired = timers.period_firings(rows, ["source"], "ts", "seq", period, report=stats)
    return fired.select("source", "fire_ts", F.col("running_max").alias("max"), F.col("running_min").alias("min"),
                        F.col("running_sum").alias("sum"), F.col("running_count").alias("count"),
                        aggregates.truncating_avg(F.col("running_sum"), F.col("running_count")).alias("avg"))


def parity_partitioning(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Odd values to partition 0 and even values to partition 1, each written to a folder of its own.

    Every task writes its rows of both partitions, so the two folders fill in
    parallel however large they are.
    """
    out = out_dir or output_dir(spark, "parity_partitioning")
    rows = _values(spark, base_dir).select("seq", "value")
    pid = F.when(F.pmod(F.col("value"), F.lit(2)) == 1, F.lit(0)).otherwise(F.lit(1))
    rows.withColumn("partition_id", pid).write.partitionBy("partition_id").parquet(f"{out}/rows")
    return spark.read.schema("seq bigint, value int, partition_id int").parquet(f"{out}/rows")


PARITY_PARTITIONING_SQL = """
SELECT seq, value, CASE WHEN value % 2 <> 0 THEN 0 ELSE 1 END AS partition_id FROM int_feed WHERE value IS NOT NULL
"""
