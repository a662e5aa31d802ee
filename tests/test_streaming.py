"""Streaming jobs fed chunk by chunk from folders the tests write, with a restart between two legs."""

import math
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from tidemark.plans import feed, logins, orders, sensors
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming import alerts, behavior, followups, payments, words
from tidemark.streaming.stateful import run_keyed


def _feed(df, order, dest, chunks, total, fmt="parquet", keep=None):
    """Append chunks of ``df`` in ``order`` to ``dest``, one file per chunk."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    width = max(1, math.ceil((hi - lo + 1) / total))
    tagged = df.withColumn("_c", F.floor((F.col(order) - lo) / width))
    for i in chunks:
        part = tagged.where(F.col("_c") == i).coalesce(1)
        part = part.select(*keep) if keep else part.drop("_c")
        part.write.mode("append").format(fmt).save(dest)


def _two_legs(df, order, run, total=6, fmt="parquet", keep=None):
    """Feed half the chunks, run, feed the rest, run again from the same checkpoint."""
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    feed, out, ck = os.path.join(root, "feed"), os.path.join(root, "out"), os.path.join(root, "ck")
    _feed(df, order, feed, range(0, total // 2), total, fmt, keep)
    run(feed, out, ck)
    _feed(df, order, feed, range(total // 2, total), total, fmt, keep)
    return run(feed, out, ck)


def test_word_count_stream_counts_once(spark):
    # made-up lines for the test: blanks, tabs, case, accents and emoji
    lines = ["a b  a", " Kalo kalo\tx ", "", "é é é", "🙂 🙂", "A a", "b"] * 3
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_id long, line string")
    got = _two_legs(df, "line_id", lambda feed, out, ck: words.word_count_stream(spark, feed, out, ck),
                    fmt="text", keep=["line"])
    expected = Counter(t for line in lines for t in line.split(" ") if t)
    assert_same_rows(spark_rows(got), list(expected.items()))


def test_ingest_stream_lands_each_message_once(spark):
    base = data_dir("odd")
    lines = read_table(spark, base, "behavior_lines").withColumn("_row", F.monotonically_increasing_id())
    got = _two_legs(lines, "_row", lambda feed, out, ck: behavior.behavior_ingest_stream(spark, feed, out, ck),
                    keep=["topic_partition", "topic_offset", "record_ts", "value"])
    sql = """
    SELECT DISTINCT topic_partition, topic_offset, record_ts, p[1], p[2], p[3], p[4],
           make_timestamp(CAST(p[5] AS BIGINT) * 1000000)
    FROM (SELECT *, string_split(value, ',') AS p FROM behavior_lines WHERE value IS NOT NULL)
    WHERE len(p) = 5 AND regexp_full_match(p[5], '-?[0-9]+')"""
    assert_same_rows(spark_rows(got), duck_rows(duck(base), sql))


def test_ingest_stream_reads_each_message_once_for_both_outputs(spark, tmp_path, monkeypatch):
    """Made-up messages: replays in the same and in a later run, one from far back, and lines that do not parse."""
    started, run = [], behavior.sinks.run
    monkeypatch.setattr(behavior.sinks, "run", lambda queries, timeout_s=None: started.extend(queries) or run(queries, timeout_s))
    good, runs = "u,i,c,pv,{}", [[0, 1, 1, 2, 3, 400_000], [400_001, 2, 3, 0, 400_001, 400_002, 1_000_000]]
    broken = {2: "u,i", 3: None, 400_002: "u,i,c,pv,x"}
    for offsets in runs:
        rows = [(0, o, broken.get(o, good.format(o))) for o in offsets]
        spark.createDataFrame(rows, "topic_partition int, topic_offset long, value string").coalesce(1) \
            .selectExpr("topic_partition", "topic_offset", "timestamp_seconds(topic_offset) AS record_ts", "value") \
            .write.mode("append").parquet(f"{tmp_path}/feed")
        landed = behavior.behavior_ingest_stream(spark, f"{tmp_path}/feed", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert sorted(r.topic_offset for r in landed.collect()) == [0, 1, 400_000, 400_001, 1_000_000]
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine").select("topic_offset", "line", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(2, "u,i", "expected 5 fields, got 2"), (3, None, "null line"),
                                            (400_002, "u,i,c,pv,x", "fifth field is not epoch seconds")]
    assert sum(p["numInputRows"] for query in started for p in query.recentProgress) == sum(map(len, runs))


DELAY_US = 5_000_000


def _late(base, table, order, where="true"):
    """Ids of rows at least 5 s behind an earlier one, and the time 5 s before the latest row."""
    rows = duck_rows(duck(base), f"""
        SELECT {order}, epoch_us(ts), max(epoch_us(ts)) OVER (ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        FROM {table} WHERE {where}""")
    return {i for i, t, m in rows if m is not None and t <= m - DELAY_US}, max(t for _, t, _ in rows) - DELAY_US


def _without(spark, base, table, order, left_out):
    """A folder with the table but for the given rows."""
    root = tempfile.mkdtemp(prefix="tidemark-kept-")
    read_table(spark, base, table).where(~F.col(order).isin(sorted(left_out))).write.parquet(f"{root}/{table}.parquet")
    return root


def test_streamed_temperature_alerts_follow_the_batch_rule(spark):
    base = data_dir("odd")
    rows = spark_rows(_two_legs(read_table(spark, base, "sensor_readings"), "reading_id",
                                lambda src, out, ck: alerts.temperature_rise_alert_stream(spark, src, out, ck, max_files_per_trigger=1)))
    left_out = [r[2] for r in rows if r[0] == "late"]
    may_be_late, passed = _late(base, "sensor_readings", "reading_id")
    assert left_out and len(left_out) == len(set(left_out)) and set(left_out) <= may_be_late
    batch = spark_rows(sensors.temperature_rise_alert(spark, _without(spark, base, "sensor_readings", "reading_id", left_out)))
    got = [(s, t, i) for kind, s, i, t in rows if kind == "alert"]
    assert set(got) <= set(batch) and len(got) == len(set(got))
    assert {r for r in batch if r[1] < passed} <= set(got) and got


def test_streamed_throttled_statistics_follow_the_batch_rule(spark):
    base = data_dir("odd")
    rows = spark_rows(_two_legs(read_table(spark, base, "int_feed"), "seq",
                                lambda src, out, ck: alerts.throttled_stats_stream(spark, src, out, ck, max_files_per_trigger=1)))
    left_out = [r[2] for r in rows if r[0] == "late"]
    may_be_late, passed = _late(base, "int_feed", "seq")
    assert len(left_out) == len(set(left_out)) and set(left_out) <= may_be_late
    batch = spark_rows(feed.throttled_stats(spark, _without(spark, base, "int_feed", "seq", left_out)))
    got = [(r[1], *r[3:]) for r in rows if r[0] == "report"]
    assert set(got) <= set(batch) and len(got) == len(set(got))
    assert {r for r in batch if r[1] < passed} <= set(got) and got


def test_streamed_failed_logins_follow_the_batch_rule(spark):
    base = data_dir("odd")
    got = spark_rows(_two_legs(read_table(spark, base, "login_events"), "login_id",
                               lambda src, out, ck: alerts.login_three_fails_stream(spark, src, out, ck, max_files_per_trigger=1)))
    late, passed = _late(base, "login_events", "login_id")
    batch = duck_rows(duck(base), logins.LOGIN_THREE_FAILS_SQL)
    assert {r for r in batch if not late & set(r[1:4]) and r[6] < passed} <= set(got)
    assert len(got) == len(set(got))
    fails = {r[0] for r in duck_rows(duck(base), "SELECT login_id FROM login_events WHERE status = 'fail'")}
    assert all(set(r[1:4]) <= fails for r in got)


def test_streamed_shipments_and_overdue_payments(spark):
    base = data_dir("sf0.001")
    events = read_table(spark, base, "order_events")
    got = _two_legs(events, "event_id", lambda src, out, ck: payments.overdue_shipments_stream(spark, src, out, ck, max_files_per_trigger=1)).collect()
    late, latest, last, pays = set(), 0, {}, {}
    for event, kind, t in sorted(tuple(r) for r in events.select("event_id", "event_type", F.unix_micros("ts")).collect()):
        if t <= latest - 5_000_000:
            late.add(event)
        latest, last[kind] = max(latest, t), max(last.get(kind, 0), t)
        if kind == "pay":
            pays[event] = t
    batch = {(r.pay_event_id, r.ship_event_id) for r in orders.order_ship_interval_join(spark, base).collect()}
    pairs = {(r.pay_event_id, r.ship_event_id) for r in got if r.ship_event_id}
    overdue = {r.pay_event_id for r in got if not r.ship_event_id}
    on_time = {p for p in batch if not late & set(p)}
    assert len(got) == len(pairs) + len(overdue) and on_time <= pairs <= batch
    passed = min(last["pay"], last["ship"]) - 5_000_000 - 86_400_000_000
    due = {event for event, t in pays.items() if t < passed and event not in late and event not in {p for p, _ in batch}}
    assert due and due <= overdue and not overdue & ({p for p, _ in on_time} | {p for p, _ in pairs})


def test_follow_ups_survive_a_stop(spark):
    limits = iter((6, None))
    clicks_in = read_table(spark, data_dir("sf0.001"), "click_events")
    got = _two_legs(clicks_in, "click_id", lambda src, out, ck: followups.click_followups_stream(
        spark, src, out, ck, after="3 seconds", groups=4, drain=True, timeout_s=next(limits)))
    seen = {(r.kind, r.click_id): r.emitted_at for r in got.collect()}
    ids = {r.click_id for r in clicks_in.select("click_id").collect()}
    assert got.count() == len(seen) == 2 * len(ids)
    assert all((seen["followup", i] - seen["row", i]).total_seconds() >= 3 for i in ids)


def test_many_keys_share_few_groups(spark):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    logins = spark.range(2000).select(F.col("id").alias("login_id"), F.col("id").cast("string").alias("user_id"), F.lit("fail").alias("status"),
                                      F.timestamp_seconds("id").alias("ts"))
    logins.coalesce(1).write.parquet(f"{root}/in")
    rows = stream_table(spark, f"{root}/in", "login_events").withWatermark("ts", "1 hour").withColumn("t", F.unix_micros("ts"))
    kept = run_keyed(rows, ["user_id"], ["t"], ["t", "login_id", "status"], alerts._FailedRun, "user_id string", shards=16)
    query = kept.writeStream.format("noop").option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start()
    query.awaitTermination()
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) == 16
