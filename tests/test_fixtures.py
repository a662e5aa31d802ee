"""Small worked cases of each operator, with the expected results written out by hand."""

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from compare import spark_rows
from tidemark.operators import aggregates, joins, lateness, patterns, timers, transforms, windows
from tidemark.plans import orders, payments, sensors
from tidemark.plans.graph import leaf_paths
from tidemark.sources import rows

EPOCH = datetime(1970, 1, 1)


def ms(n):
    return EPOCH + timedelta(milliseconds=n)


def us(n_ms):
    return n_ms * 1000


def test_word_count(spark):
    lines = spark.createDataFrame([("hello world",), ("hello world",)], "value string")
    assert sorted(spark_rows(aggregates.word_count(lines))) == [("hello", 2), ("world", 2)]


def test_running_sum_by_computed_key(spark):
    for n, mod, expected in ((8, 3, [1, 2, 3, 5, 7, 9, 12, 15]), (5, 2, [1, 2, 4, 6, 9])):
        df = spark.createDataFrame([(v, v, v % mod) for v in range(1, n + 1)], "seq long, v long, k long")
        out = aggregates.running_stats(df, ["k"], "v", "seq", ("sum",))
        assert [r.running_sum for r in out.orderBy("seq").collect()] == expected


def test_running_stats_example(spark):
    df = spark.createDataFrame([(1, 5), (2, 2), (3, 9)], "seq long, v int")
    out = aggregates.running_stats(df, [], "v", "seq", ("max", "min", "sum", "count"))
    got = [(r.running_max, r.running_min, r.running_sum, r.running_count,
            int(r.running_sum / r.running_count)) for r in out.orderBy("seq").collect()]
    assert got == [(5, 5, 5, 1, 5), (5, 2, 7, 2, 3), (9, 2, 16, 3, 5)]


def test_csv_click_count_and_changelog(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-csv-")
    with open(os.path.join(folder, "file.csv"), "w") as f:
        f.write("Mary,./home\nBob,./cart\nMary,./prod?id=1\nLiz,./home\n")
    clicks = rows.csv_table(spark, "click_csv", folder, "username STRING, url STRING")
    counts = spark.sql("SELECT username, COUNT(url) AS cnt FROM click_csv GROUP BY username")
    assert sorted(spark_rows(counts)) == [("Bob", 1), ("Liz", 1), ("Mary", 2)]
    ordered = clicks.withColumn("order", F.monotonically_increasing_id())
    running = aggregates.running_count(ordered, ["username"], "order")
    log = aggregates.changelog(running, ["username"], "cnt", "order").orderBy("order", F.col("op").desc())
    assert [(r.op, r.username, r.cnt) for r in log.collect()] == [
        ("+I", "Mary", 1), ("+I", "Bob", 1), ("-U", "Mary", 1), ("+U", "Mary", 2), ("+I", "Liz", 1)]


def test_filter_in_and_custom_partitions(spark):
    colors = spark.createDataFrame([("white",), ("black",), ("gray",)], "c string")
    assert [r.c for r in transforms.filter_in(colors, "c", ["white", "black", "white"]).collect()] == ["white", "black"]
    ints = spark.createDataFrame([(v,) for v in range(1, 9)], "v int")
    placed = transforms.partition_by_id(ints, 2, F.when(F.col("v") % 2 == 1, 0).otherwise(1))
    parts = placed.withColumn("p", F.spark_partition_id()).groupBy("p").agg(F.sort_array(F.collect_list("v")))
    assert sorted(spark_rows(parts)) == [(0, [1, 3, 5, 7]), (1, [2, 4, 6, 8])]


def test_equi_joins(spark):
    left = spark.createDataFrame([("key-1", 1), ("key-2", 2), ("key-1", 3), ("key-2", 4)], "k string, l int")
    right = spark.createDataFrame([("key-1", 5), ("key-2", 6), ("key-1", 7), ("key-2", 8)], "k string, r int")
    assert joins.equi_join(left, right, ["k"]).count() == 8
    left = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 4), ("a", 5)], "k string, l int")
    right = spark.createDataFrame([("a", 5), ("b", 6), ("c", 7), ("d", 8), ("a", 9)], "k string, r int")
    pairs = joins.equi_join(left, right, ["k"])
    assert pairs.count() == 7 and pairs.where(F.col("k") == "a").count() == 4


def test_window_joins(spark):
    left = spark.createDataFrame([("a", ms(1000)), ("b", ms(2000)), ("a", ms(3000))], "k string, lt timestamp")
    right = spark.createDataFrame([("a", ms(4000)), ("b", ms(5000)), ("a", ms(6000)), ("a", ms(9000))],
                                  "k string, rt timestamp")
    got = joins.window_join(left, right, "k", "lt", "rt", "5 seconds").select("k", "lt", "rt")
    assert sorted(spark_rows(got)) == [("a", us(1000), us(4000)), ("a", us(3000), us(4000))]
    left = spark.createDataFrame([(k, ms(t)) for k in "ab" for t in (1000, 2000)], "k string, lt timestamp")
    right = spark.createDataFrame([(k, ms(t)) for k in "ab" for t in (3000, 4000)], "k string, rt timestamp")
    assert joins.window_join(left, right, "k", "lt", "rt", "5 seconds").count() == 8


def test_interval_joins(spark):
    h = 3_600_000
    pay = spark.createDataFrame([("o", ms(12 * h))], "order_id string, pay_ts timestamp")
    ships = spark.createDataFrame([("o", ms(x * h)) for x in (10, 13, 14, 24, 48)], "order_id string, ship_ts timestamp")
    got = joins.interval_join(pay, ships, "order_id", "pay_ts", "ship_ts", "-1 day", "1 day")
    assert sorted(r.ship_ts.hour + 24 * (r.ship_ts.day - 1) for r in got.collect()) == [10, 13, 14, 24]
    buy = spark.createDataFrame([("o", ms(48 * h))], "order_id string, pay_ts timestamp")
    ships = spark.createDataFrame([("o", ms(x * h)) for x in (32, 60, 72, 84, 95, 96, 200)],
                                  "order_id string, ship_ts timestamp")
    got = joins.interval_join(buy, ships, "order_id", "pay_ts", "ship_ts", "-1 day", "3 days")
    assert got.count() == 6


def test_reconcile_example(spark):
    app = spark.createDataFrame([(1, "order-1", ms(1000)), (2, "order-2", ms(4000))],
                                "payment_id long, order_id string, ts timestamp")
    wallet = spark.createDataFrame([(11, "order-1", ms(3000)), (12, "order-2", ms(11000))],
                                   "receipt_id long, order_id string, ts timestamp")
    got = sorted((r.order_id, r.outcome, r.first_side) for r in payments.reconcile(app, wallet).collect())
    assert got == [("order-1", "matched", "app"), ("order-2", "app_only", "app"), ("order-2", "wallet_only", "wallet")]


def test_control_filter_example(spark):
    control = spark.createDataFrame([(1, "Mary", ms(2000)), (2, "Bob", ms(5000))],
                                    "filter_id long, username string, ts timestamp")
    clicks = spark.createDataFrame([(i, u, ms(t)) for i, (u, t) in enumerate(
        [("Mary", 1000), ("Mary", 2000), ("Bob", 3000), ("Mary", 5000), ("Bob", 6000)])],
        "click_id long, username string, ts timestamp")
    got = joins.control_filter(clicks, control, "username", "ts", "filter_id")
    assert sorted((r.username, r.ts) for r in got.collect()) == [("Bob", ms(6000)), ("Mary", ms(2000))]


def test_sessions_without_watermark_split(spark):
    for times, end in (((1000, 2000, 3000, 8000), 13000), ((1000, 3000, 4000, 9000), 14000)):
        df = spark.createDataFrame([(i, "u", ms(t)) for i, t in enumerate(times)], "id long, k string, ts timestamp")
        got = windows.sessionize(df, ["k"], "ts", "5 seconds", "id").collect()
        assert [(r.session_start, r.session_end, r.cnt) for r in got] == [(ms(1000), ms(end), 4)]


def test_early_ticks(spark):
    df = spark.createDataFrame([(ms(1234),)], "ts timestamp")
    got = windows.early_window_counts(df, "ts", "10 seconds", "1 second").orderBy("tick").collect()
    assert [r.tick for r in got] == [ms(t) for t in range(2000, 10001, 1000)]
    assert [r.is_final for r in got] == [False] * 8 + [True]


def test_late_rows_with_a_placed_watermark(spark):
    # a row on a throwaway key stands for a hand-placed watermark: M - 1 ms = 5000
    df = spark.createDataFrame([(1, "x", ms(1000)), (2, "x", ms(2000)), (3, "wm", ms(5001)), (4, "x", ms(3000))],
                               "id long, k string, ts timestamp")
    late = lateness.label_late(df, "ts", "id").where("is_late").collect()
    assert [r.id for r in late] == [4]
    df = spark.createDataFrame([(1, "x", ms(1000)), (2, "x", ms(3000)), (3, "wm", ms(5001)), (4, "x", ms(7000)),
                                (5, "x", ms(2000))], "id long, k string, ts timestamp")
    assert [r.id for r in lateness.label_late(df, "ts", "id").where("is_late").collect()] == [5]


def test_window_late_rows_example(spark):
    rows_ = [(1, "x", 1000), (2, "x", 2000), (3, "x", 1500), (4, "wm", 5001), (5, "x", 3000)]
    df = spark.createDataFrame([(i, k, ms(t)) for i, k, t in rows_], "id long, k string, ts timestamp")
    counts, diverted = lateness.window_late_rows(df, ["k"], "ts", "id", "5 seconds", counted=F.col("k") == "x")
    assert [(r.window_start, r.cnt) for r in counts.collect()] == [(ms(0), 3)]
    assert [r.id for r in diverted.collect()] == [5]


def test_login_patterns(spark):
    df = spark.createDataFrame([(1, "user-1", "fail", ms(1000)), (2, "user-1", "fail", ms(2000)),
                                (3, "user-2", "success", ms(3000)), (4, "user-1", "fail", ms(4000)),
                                (5, "user-1", "fail", ms(5000))], "login_id long, user_id string, status string, ts timestamp")
    m = patterns.consecutive(df, ["user_id"], [F.col("ts"), F.col("login_id")], "ts", F.col("status") == "fail", 3,
                             ["ts"])
    got = sorted((r.lag2_ts, r.lag1_ts, r.ts) for r in m.collect())
    assert got == [(ms(1000), ms(2000), ms(4000)), (ms(2000), ms(4000), ms(5000))]


def test_order_deadlines(spark):
    schema = "event_id long, order_id string, event_type string, ts timestamp"
    c3 = spark.createDataFrame([(1, "order-1", "create", ms(1000)), (2, "order-2", "create", ms(2000)),
                                (3, "order-2", "create", ms(4000)), (4, "order-1", "pay", ms(9000))], schema)
    got = sorted((r.order_id, r.outcome, r.create_ts) for r in orders.pay_within(c3).collect())
    assert got == [("order-1", "timeout", ms(1000)), ("order-2", "timeout", ms(4000))]
    c4 = spark.createDataFrame([(1, "order-1", "create", ms(1000)), (2, "order-2", "create", ms(2000)),
                                (3, "order-1", "pay", ms(4000)), (4, "order-2", "pay", ms(9000))], schema)
    got = sorted((r.order_id, r.outcome, r.close_ts) for r in orders.order_timer(c4).collect())
    assert got == [("order-1", "paid", ms(4000)), ("order-2", "timeout", ms(7000))]


def test_leaf_paths_example(spark):
    edges = spark.createDataFrame([("source", "m0"), ("source", "m1"), ("m0", "filter"), ("m0", "m1"),
                                   ("m1", "filter"), ("filter", "print")], "src string, dst string")
    assert sorted(r.path for r in leaf_paths(edges).collect()) == [
        "source-m0-filter-print", "source-m0-m1-filter-print", "source-m1-filter-print"]


def test_throttle_and_rise_timers(spark):
    df = spark.createDataFrame([(1, "s", ms(0)), (2, "s", ms(2000)), (3, "s", ms(7000))],
                               "reading_id long, sensor_id string, ts timestamp")
    got = timers.period_firings(df, ["sensor_id"], "ts", "reading_id", "3 seconds").orderBy("fire_ts").collect()
    assert [(r.reading_id, r.fire_ts) for r in got] == [(2, ms(3000)), (3, ms(10000))]
    readings = [(1, 1.0, 0), (2, 2.0, 300), (3, 2.0, 600), (4, 3.0, 900)]
    schema = "reading_id long, temperature double, t long"

    def alerts(rs):
        df = spark.createDataFrame(rs, schema).select("reading_id", F.lit("s").alias("sensor_id"),
                                                     "temperature", F.timestamp_millis("t").alias("ts"))
        return [r.alert_ts for r in sensors.rise_alerts(df).collect()]

    assert alerts(readings) == [ms(1300)]
    assert alerts(readings + [(5, 1.0, 1200)]) == []


def test_parallel_range(spark):
    assert rows.parallel_range(spark, 10, 3).count() == 10
    assert rows.parallel_range(spark, 4, 3, replicate=True).count() == 12


def test_rise_alert_keeps_value_when_asked(spark):
    readings = [(1, 1.0, 0), (2, 2.0, 300), (3, 2.0, 2000), (4, 3.0, 2100)]
    df = spark.createDataFrame(readings, "reading_id long, temperature double, t long").select(
        "reading_id", F.lit("s").alias("sensor_id"), "temperature", F.timestamp_millis("t").alias("ts"))
    forgetting = sorted(r.alert_ts for r in sensors.rise_alerts(df).collect())
    keeping = sorted(r.alert_ts for r in sensors.rise_alerts(df, forget_after_alert=False).collect())
    assert forgetting == [ms(1300), ms(3100)]
    assert keeping == [ms(1300), ms(3100)]
    readings = [(1, 1.0, 0), (2, 2.0, 300), (3, 3.0, 2000)]
    df = spark.createDataFrame(readings, "reading_id long, temperature double, t long").select(
        "reading_id", F.lit("s").alias("sensor_id"), "temperature", F.timestamp_millis("t").alias("ts"))
    assert [r.alert_ts for r in sensors.rise_alerts(df).collect()] == [ms(1300)]
    assert sorted(r.alert_ts for r in sensors.rise_alerts(df, forget_after_alert=False).collect()) == [
        ms(1300), ms(3000)]


def test_control_filter_with_and_without_buckets(spark):
    from tidemark.sources.tables import read_table
    from compare import data_dir

    base = data_dir("odd")
    clicks = read_table(spark, base, "click_events")
    control = read_table(spark, base, "user_filters")
    one_level = joins.control_filter(clicks, control, "username", "ts", "filter_id")
    bucketed = joins.control_filter(clicks, control, "username", "ts", "filter_id", rows_per_bucket=50)
    assert sorted(spark_rows(one_level)) == sorted(spark_rows(bucketed))
    assert one_level.count() > 0


def test_buckets_stay_bounded_with_wild_values(spark):
    from tidemark.operators import scan

    # made up for the test: evenly spaced times, 4 in 10,000 of them in the wrong unit
    rows = spark.range(200_000).select(F.when(F.col("id") % 2500 == 0, F.col("id") * 10**9).otherwise(F.col("id")).alias("t"))
    for ranges in (scan.MAX_RANGES, 5):
        scan.MAX_RANGES, before = ranges, scan.MAX_RANGES
        try:
            sizes = rows.groupBy(scan.order_buckets(rows, "t", 10_000).alias("b")).agg(
                F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("b").collect()
        finally:
            scan.MAX_RANGES = before
        assert all(x.hi < y.lo for x, y in zip(sizes, sizes[1:]))
        assert len(sizes) >= 20 or ranges == 5
        assert max(r.n for r in sizes) <= (20_000 if ranges > 5 else 45_000)


def test_key_time_lines_and_event_view(spark):
    from tidemark.operators.transforms import event_view
    from tidemark.sources.lines import ingest_key_time

    # made-up "key seconds" lines for the test, one of them malformed
    lines = spark.createDataFrame([("a 1",), ("b 2",), ("c x",)], "value string")
    got = sorted((r.key, r.ts) for r in ingest_key_time(lines).collect() if r.ts is not None)
    assert got == [("a", ms(1000)), ("b", ms(2000))]
    clicks = spark.createDataFrame([("Mary", "./home", 1000)], "user string, url string, t long")
    event_view(clicks, "click_view", {"username": "user", "url": "url", "row_time": F.timestamp_millis("t")},
               "row_time")
    assert spark.sql("SELECT username, row_time FROM click_view").collect()[0].row_time == ms(1000)
