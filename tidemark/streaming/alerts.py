"""Streaming alarms and reports per key, on rows put back into time order: sensors, logins and the integer feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import micros
from tidemark.operators.aggregates import truncating_avg
from tidemark.operators.timers import Machine
from tidemark.plans.logins import FAIL
from tidemark.plans.sensors import RiseMachine
from tidemark.sources.tables import stream_table
from tidemark.streaming import sinks
from tidemark.streaming.stateful import keep_late_rows, run_keyed


def _append(spark: SparkSession, result: DataFrame, out: str, checkpoint: str, trigger: str, timeout_s: float | None,
            side: str | None = None) -> DataFrame:
    """Append to ``out``, one folder per value of ``side``, and return what it holds."""
    writer = result.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    if side:
        writer = writer.partitionBy(side)
    sinks.run([sinks.with_trigger(writer, trigger).start()], timeout_s)
    return spark.read.schema(result.schema).parquet(out).select(*result.columns)


def temperature_rise_alert_stream(spark: SparkSession, source: str, out: str, checkpoint: str, hold: str = "1 second",
                                  delay: str = "5 seconds", trigger: str = "available_now",
                                  max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Alert when a sensor's temperature rises and does not fall within ``hold``, while readings stream in.

    The rule is that of the batch job. Rows of kind ``alert`` name the reading
    that armed the timer; readings that came too late to be considered go to
    the side output, as rows of kind ``late``.
    """
    readings = stream_table(spark, source, "sensor_readings", max_files_per_trigger) \
        .where(F.col("temperature").isNotNull() & ~F.isnan("temperature")).withColumn("t", F.unix_micros("ts"))
    hold_us = micros(hold)
    found = run_keyed(keep_late_rows(readings, "ts", delay), ["sensor_id"], ["t", "reading_id"],
                      ["t", "reading_id", "temperature"], lambda key: _LiveRise(key, hold_us),
                      "sensor_id string, alert_us long, reading_id long", lambda key, row: (key[0], None, row[1]))
    result = found.select(F.when(F.col("alert_us").isNull(), "late").otherwise("alert").alias("kind"), "sensor_id",
                          "reading_id", F.timestamp_micros("alert_us").alias("alert_ts"))
    return _append(spark, result, f"{out}/alerts", f"{checkpoint}/alerts", trigger, timeout_s, side="kind")


class _LiveRise(RiseMachine):
    """Remembers a sensor's last temperature between micro-batches."""

    def at_rest(self) -> bool:
        return self.pending is None and self.prev is None


class _Throttle(Machine):
    """Statistics over all values (time, number, value), reported when the timer of the first unreported one fires."""

    def __init__(self, key: tuple, period_us: int):
        super().__init__(key)
        self.period_us = period_us
        self.fire = self.armed = None
        self.stats = None

    def step(self, row: tuple) -> list[tuple]:
        t, seq, value = row
        out = self.finish() if self.fire is not None and t > self.fire else []
        if self.fire is None:
            self.fire, self.armed = t + self.period_us, seq
        high, low, total, count = self.stats or (value, value, 0, 0)
        self.stats = (max(high, value), min(low, value), total + value, count + 1)
        return out

    def finish(self) -> list[tuple]:
        report = [] if self.fire is None else [(self.key[0], self.armed, self.fire, *self.stats)]
        self.fire = None
        return report

    def deadline(self) -> int | None:
        return self.fire


def throttled_stats_stream(spark: SparkSession, source: str, out: str, checkpoint: str, period: str = "10 seconds",
                           delay: str = "5 seconds", trigger: str = "available_now",
                           max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Each producer's statistics so far, at most once per ``period``, while values stream in.

    The rule is that of the batch job. Rows of kind ``report`` name the value
    that armed the timer; values that came too late to be counted go to the
    side output, as rows of kind ``late``.
    """
    values = stream_table(spark, source, "int_feed", max_files_per_trigger).where(F.col("value").isNotNull()) \
        .withColumn("t", F.unix_micros("ts"))
    period_us = micros(period)
    found = run_keyed(keep_late_rows(values, "ts", delay), ["source"], ["t", "seq"], ["t", "seq", "value"],
                      lambda key: _Throttle(key, period_us),
                      "source string, seq long, fire_us long, max int, min int, sum long, count long",
                      lambda key, row: (key[0], row[1], *[None] * 5))
    result = found.select(F.when(F.col("fire_us").isNull(), "late").otherwise("report").alias("kind"), "source", "seq",
                          F.timestamp_micros("fire_us").alias("fire_ts"), "max", "min", "sum", "count",
                          truncating_avg(F.col("sum"), F.col("count")).alias("avg"))
    return _append(spark, result, f"{out}/reports", f"{checkpoint}/reports", trigger, timeout_s, side="kind")


class _FailedRun(Machine):
    """Reports every three adjacent failures of a user's logins (time, id, status)."""

    def __init__(self, key: tuple):
        super().__init__(key)
        self.run = []

    def step(self, row: tuple) -> list[tuple]:
        t, login, status = row
        run = [*self.run, (login, t)] if status == FAIL else []
        self.run = run[-2:]
        return [(self.key[0], *[r[0] for r in run], *[r[1] for r in run])] if len(run) == 3 else []

    def at_rest(self) -> bool:
        return not self.run


def login_three_fails_stream(spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = "5 seconds",
                             trigger: str = "available_now", max_files_per_trigger: int | None = None,
                             timeout_s: float | None = None) -> DataFrame:
    """Every three consecutive failed logins of a user, by login time, while the events stream in.

    Logins later than ``delay`` are left out. Matches are appended to ``<out>/matches``.
    """
    logins = stream_table(spark, source, "login_events", max_files_per_trigger).withWatermark("ts", delay) \
        .withColumn("t", F.unix_micros("ts"))
    places = ("first", "second", "third")
    found = run_keyed(logins, ["user_id"], ["t", "login_id"], ["t", "login_id", "status"], _FailedRun,
                      "user_id string, " + ", ".join([f"{p}_id long" for p in places] + [f"{p}_us long" for p in places]))
    result = found.select("user_id", *[f"{p}_id" for p in places],
                          *[F.timestamp_micros(f"{p}_us").alias(f"{p}_ts") for p in places])
    return _append(spark, result, f"{out}/matches", f"{checkpoint}/matches", trigger, timeout_s)
