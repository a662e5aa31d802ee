"""Generated event lists, with a hot key, ties and rows exactly on deadlines, against plain models."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from test_machines import throttle_replay
from tidemark.operators import scan, timers
from tidemark.operators.scan import ROWS_PER_BUCKET_CONF
from tidemark.plans import payments, sensors

S = 1_000_000
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Times step in half seconds, so gaps of exactly 1, 3 and 5 s (the timers under test) come up often.
events = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "k1", "k2"]), st.integers(0, 40)),
                  min_size=1, max_size=60)


def _frame(spark, rows, extra=None):
    data = [(i, k, t * 500_000, *(extra[i] if extra else ())) for i, (k, t) in enumerate(rows)]
    schema = "id long, k string, t long" + ("".join(f", x{j} double" for j in range(len(extra[0]))) if extra else "")
    return spark.createDataFrame(data, schema).withColumn("ts", F.timestamp_micros("t"))


@SETTINGS
@given(rows=events)
def test_period_firings_model(spark, rows):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "5")
    try:
        df = _frame(spark, rows)
        got = timers.period_firings(df, ["k"], "ts", "id", "3 seconds").select("k", "fire_ts", "id")
        by_key = defaultdict(list)
        for i, (k, t) in enumerate(rows):
            by_key[k].append((i, t * 500_000))
        expected = []
        for k, rs in by_key.items():
            rs = sorted(rs, key=lambda r: (r[1], r[0]))
            expected += [(k, fire, last[0]) for fire, last in throttle_replay([(r[0], r[1]) for r in rs], 3 * S)]
        assert_same_rows(spark_rows(got), expected)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)


@SETTINGS
@given(rows=events, temps=st.lists(st.integers(0, 3), min_size=60, max_size=60))
def test_rise_alerts_model(spark, rows, temps):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "5")
    try:
        df = _frame(spark, rows, [(float(temps[i]),) for i in range(len(rows))]).select(
            F.col("id").alias("reading_id"), F.col("k").alias("sensor_id"), F.col("x0").alias("temperature"), "ts")
        got = spark_rows(sensors.rise_alerts(df))
        by_key = defaultdict(list)
        for i, (k, t) in enumerate(rows):
            by_key[k].append((t * 500_000, i, float(temps[i])))
        expected = []
        for k, rs in by_key.items():
            prev, pending = None, None
            for t, rid, v in sorted(rs):
                if pending and pending[0] < t:
                    expected.append((k, *pending))
                    pending, prev = None, None
                if prev is not None:
                    if v > prev and pending is None:
                        pending = (t + S, rid)
                    elif v < prev:
                        pending = None
                prev = v
            if pending:
                expected.append((k, *pending))
        assert_same_rows(got, expected)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)


@SETTINGS
@given(rows=events, sides=st.lists(st.integers(0, 1), min_size=60, max_size=60))
def test_reconcile_model(spark, rows, sides):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "5")
    try:
        df = _frame(spark, rows)
        side = spark.createDataFrame([(i, sides[i]) for i in range(len(rows))], "id long, side int")
        tagged = df.join(side, "id")
        app = tagged.where("side = 0").select(F.col("id").alias("payment_id"), F.col("k").alias("order_id"), "ts")
        wallet = tagged.where("side = 1").select(F.col("id").alias("receipt_id"), F.col("k").alias("order_id"), "ts")
        got = spark_rows(payments.reconcile(app, wallet))
        by_key = defaultdict(list)
        for i, (k, t) in enumerate(rows):
            by_key[k].append((t * 500_000, sides[i], i))
        expected = []
        for k, rs in by_key.items():
            pending = None
            for t, sd, i in sorted(rs):
                if pending and t > pending[0] + 5 * S:
                    expected.append(_expired(k, pending))
                    pending = None
                if pending is None or pending[1] == sd:
                    pending = (t, sd, i)
                    continue
                a, w = (pending, (t, sd, i)) if pending[1] == 0 else ((t, sd, i), pending)
                expected.append((k, "matched", "app" if pending[1] == 0 else "wallet", a[2], w[2], a[0], w[0]))
                pending = None
            if pending:
                expected.append(_expired(k, pending))
        assert_same_rows(got, expected)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)


def _expired(k, p):
    if p[1] == 0:
        return (k, "app_only", "app", p[2], None, p[0], None)
    return (k, "wallet_only", "wallet", None, p[2], None, p[0])


@SETTINGS
@given(rows=events, bucket=st.integers(1, 9))
def test_running_and_neighbors_model(spark, rows, bucket):
    df = _frame(spark, rows)
    b = scan.order_buckets(df, "id", bucket)
    out = scan.running(df, ["k"], [F.col("id")], [("s", "sum", F.col("t")), ("mx", "max", F.col("t"))], b)
    out = scan.neighbors(out, ["k"], [F.col("id")], ["t"], b, lags=2, leads=1)
    got = spark_rows(out.select("id", "s", "mx", "lag1_t", "lag2_t", "lead1_t"))
    by_key = defaultdict(list)
    for i, (k, t) in enumerate(rows):
        by_key[k].append((i, t * 500_000))
    expected = []
    for rs in by_key.values():
        ts = [t for _, t in rs]
        for j, (i, t) in enumerate(rs):
            expected.append((i, sum(ts[:j + 1]), max(ts[:j + 1]), ts[j - 1] if j >= 1 else None,
                             ts[j - 2] if j >= 2 else None, ts[j + 1] if j + 1 < len(ts) else None))
    assert_same_rows(got, expected)


def test_keyed_scans_never_gather_rows_in_one_partition(spark):
    from compare import data_dir
    from tidemark.plans import clicks, logins
    from tidemark.sources.tables import read_table

    spark.conf.set(ROWS_PER_BUCKET_CONF, "50")
    try:
        base = data_dir("sf0.001")
        for df in (clicks.running_page_views(spark, base), clicks.click_sessions(spark, base),
                   logins.login_three_fails(spark, base),
                   payments.reconcile(read_table(spark, base, "app_payments"), read_table(spark, base, "wallet_receipts"))):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "SinglePartition" not in plan
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
