"""Keyed scans with tiny buckets, so hot keys span many buckets: results must not change."""

import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, spark_rows
from test_machines import reconcile_replay, reconciled, rise_replay, risen
from tidemark.operators.scan import ROWS_PER_BUCKET_CONF
from tidemark.plans import feed, payments, sensors

SCANNED = ["click_sessions", "arrival_click_sessions", "running_page_views", "click_count_changelog",
           "control_filtered_clicks", "watermark_trace", "late_rows_side_output", "window_late_rows",
           "late_rows_hourly_audit", "running_sum", "running_min_max", "running_avg", "running_stats",
           "login_three_fails", "login_repeated_fails", "login_state_machine", "login_breach_report", "page_transitions", "order_pay_within", "order_timeout",
           "view_cart_buy", "open_orders_changelog", "sorted_history_trace"]


@pytest.fixture()
def tiny_buckets(spark):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "37")
    yield spark
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


def test_throttled_statistics_of_many_buckets_read_the_feed_once_per_step(tiny_buckets):
    """Local and earlier statistics, the timers each bucket leaves pending, and the firings."""
    fired = feed.throttled_stats(tiny_buckets, data_dir("sf0.001"))
    assert fired._jdf.queryExecution().optimizedPlan().toString().count("Relation [") <= 4


def test_reconcile_with_tiny_buckets(tiny_buckets):
    base = data_dir("odd")
    got = payments.payment_reconcile(tiny_buckets, base).select(
        "order_id", "outcome", "first_side", "payment_id", "receipt_id", "app_ts", "wallet_ts")
    assert_same_rows(spark_rows(got), reconcile_replay(base))


def test_rise_alerts_with_tiny_buckets(tiny_buckets):
    base = data_dir("sf0.001")
    assert_same_rows(spark_rows(sensors.temperature_rise_alert(tiny_buckets, base)), rise_replay(base))


@pytest.mark.parametrize("step_ms", [300, 900])
def test_sensor_that_never_pauses(tiny_buckets, step_ms):
    """One sensor with made-up readings at most ``step_ms`` apart, some at the same time, with long flat and rising runs."""
    rng, rows, t, v = random.Random(step_ms), [], 0, 20
    for rid in range(3000):
        t += rng.choice([0, 100, step_ms])
        v += rng.choice([-1, 0, 0, 1, 1] if rid // 100 % 3 else [0, 0, 0, 0, 1])
        rows.append(("s", t * 1000, rid, float(v)))
    df = tiny_buckets.createDataFrame(rows, "sensor_id string, us long, reading_id long, temperature double")
    got = sensors.rise_alerts(df.withColumn("ts", F.timestamp_micros("us")))
    expected = risen(rows)
    assert len(expected) > 100
    assert_same_rows(spark_rows(got), expected)


def test_order_that_never_pauses(tiny_buckets):
    """One order with made-up payments on both sides, mostly in turn, some of them exactly at the limit or just beyond it."""
    rng, rows, t, side = random.Random(1), [], 0, 0
    for rid in range(3000):
        t += rng.choice([0, 400, 3000, 5000, 5001] if rid % 7 == 0 else [0, 400, 5000])
        side = 1 - side if rng.random() < 0.9 else side
        rows.append(("o", t * 1000, side, rid))
    df = tiny_buckets.createDataFrame(rows, "order_id string, us long, side int, id long").withColumn("ts", F.timestamp_micros("us"))
    got = payments.reconcile(df.where("side = 0").withColumnRenamed("id", "payment_id"), df.where("side = 1").withColumnRenamed("id", "receipt_id"))
    expected = reconciled(rows)
    assert {r[1] for r in expected} == {"matched", "app_only", "wallet_only"}
    assert_same_rows(spark_rows(got), expected)
