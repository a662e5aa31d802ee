"""Sensor jobs: temperature-rise alerts with a cancelable timer, daily alert counts, throttling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import floor_div, floor_to, micros, ts_micros
from tidemark.operators import scan, timers
from tidemark.sources.tables import read_table


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


class RiseMachine(timers.Machine):
    """The rise alerts of a sensor's readings (time in microseconds, id, temperature), in tables and streams."""

    def __init__(self, key: tuple, hold_us: int, forget: bool = True):
        super().__init__(key)
        self.hold_us = hold_us
        self.forget = forget
        self.prev = None
        self.pending = None

    def step(self, row: tuple) -> list[tuple]:
        t, rid, v = row
        out = []
        if self.pending is not None and self.pending[0] < t:
            out = self.finish()
        if self.prev is not None:
            if v > self.prev and self.pending is None:
                self.pending = (t + self.hold_us, rid)
            elif v < self.prev:
                self.pending = None
        self.prev = v
        return out

    def finish(self) -> list[tuple]:
        if self.pending is None:
            return []
        alert, self.pending = (self.key[0], *self.pending), None
        if self.forget:
            self.prev = None
        return [alert]

    def deadline(self) -> int | None:
        return None if self.pending is None else self.pending[0]


def rise_alerts(readings: DataFrame, hold: str | int = "1 second", forget_after_alert: bool = True) -> DataFrame:
    """Alert when a sensor's temperature rises and does not fall within ``hold``.

    A strict rise over the previous reading arms a timer unless one is
    pending; a strict fall cancels it; when it fires the previous value is
    forgotten (with ``forget_after_alert=False`` it is kept).

    After a fall no timer is pending, and neither is one when an equal value comes
    more than ``hold`` after the last rise. Sensors are cut into independent
    segments there, so a segment ends when the temperature stops climbing, and a
    sensor that never pauses spreads over many tasks. A reading within
    ``hold`` before the next segment is left out: a timer that it arms is cancelled.
    """
    hold_us = micros(hold)
    kept = readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature")) \
        .select("sensor_id", ts_micros(F.col("ts")).alias("_t"), F.col("reading_id").alias("_id"), F.col("temperature").alias("_v"))
    keys, order, bucket = ["sensor_id"], ["_t", "_id"], scan.order_buckets(kept, "_t")
    before = F.col("lag1__v")
    rows = scan.neighbors(kept, keys, order, ["_v"], bucket, lags=1)
    rows = scan.running(rows, keys, order, [("_rise", "max", F.when(F.col("_v") > before, F.col("_t")))], bucket)
    at_rest = F.coalesce(F.col("_t") - F.col("_rise") > hold_us, F.lit(True))
    starts = before.isNull() | (F.col("_v") < before) | ((F.col("_v") == before) & at_rest)
    rows = rows.withColumn("_start", F.when(starts, F.col("_t")))
    rows = scan.running(rows, keys, order, [(timers.SEGMENT, "max", F.col("_start"))], bucket)
    rows = scan.running(rows, keys, [F.desc(c) for c in order], [("_end", "min", F.col("_start"))],
                        None if bucket is None else -bucket, inclusive=False)
    out = timers.run_machines(rows.where(F.col("_end").isNull() | (F.col("_t") + hold_us < F.col("_end"))), keys, order,
                              ["_t", "_id", "_v"], lambda key: RiseMachine(key, hold_us, forget_after_alert),
                              "sensor_id string, alert_ts long, armed_id long")
    return out.select("sensor_id", F.timestamp_micros("alert_ts").alias("alert_ts"), "armed_id")


def temperature_rise_alert(spark: SparkSession, base_dir: str, hold: str = "1 second") -> DataFrame:
    """Temperature-rise alerts per sensor."""
    return rise_alerts(_readings(spark, base_dir), hold)


def sensor_alert_daily(spark: SparkSession, base_dir: str, hold: str = "1 second") -> DataFrame:
    """Temperature-rise alerts per sensor and UTC day."""
    alerts = rise_alerts(_readings(spark, base_dir), hold)
    # The UTC calendar day, from the instant itself rather than the session time zone.
    day = F.date_from_unix_date(floor_div(ts_micros(F.col("alert_ts")), 86_400_000_000).cast("int"))
    return alerts.groupBy("sensor_id", day.alias("day")).agg(F.count(F.lit(1)).alias("alerts"))


def throttled_latest(spark: SparkSession, base_dir: str, period: str = "3 seconds") -> DataFrame:
    """Each sensor's latest reading, reported once per period that starts at a reading."""
    readings = _readings(spark, base_dir)
    fired = timers.period_firings(readings, ["sensor_id"], "ts", "reading_id", period)
    return fired.select("sensor_id", "fire_ts", "reading_id", "temperature")


SENTINEL = -999.0


def sensor_temperature_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and hour: readings, usable readings, and min, max and mean of usable temperatures.

    A reading is usable when its temperature is a number other than the
    -999.0 sentinel; null, NaN and sentinel readings count only in
    ``readings``, so the gap between the two counts flags a failing sensor.
    """
    readings = _readings(spark, base_dir)
    usable = F.col("temperature").isNotNull() & ~F.isnan("temperature") & (F.col("temperature") != F.lit(SENTINEL))
    temp = F.when(usable, F.col("temperature"))
    return readings.groupBy("sensor_id", floor_to(F.col("ts"), "1 hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(temp).alias("usable"), F.min(temp).alias("min_temp"),
        F.max(temp).alias("max_temp"), F.avg(temp).alias("avg_temp"))


SENSOR_TEMPERATURE_HOURLY_SQL = """
SELECT sensor_id, make_timestamp(floor(epoch_us(ts) / 3600000000)::BIGINT * 3600000000) AS hour_start,
       CAST(count(*) AS BIGINT) AS readings, CAST(count(t) AS BIGINT) AS usable, min(t) AS min_temp,
       max(t) AS max_temp, avg(t) AS avg_temp
FROM (SELECT sensor_id, ts, CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) AND temperature <> -999.0
                                 THEN temperature END AS t FROM sensor_readings)
GROUP BY 1, 2
"""
