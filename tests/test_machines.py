"""Timer-driven jobs against plain sequential replays of their rules, one key at a time."""

import math
from collections import defaultdict

import duckdb
import pytest

from compare import assert_same_rows, data_dir, spark_rows
from tidemark.plans import feed, lateness, payments, sensors

FOLDERS = ["odd", "sf0.001", "sf0.01"]
S = 1_000_000


def _rows(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("click_events", "app_payments", "wallet_receipts", "sensor_readings", "int_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _by_key(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    return groups


def reconcile_replay(base):
    rows = _rows(base, "SELECT order_id, epoch_us(ts), 0, payment_id FROM app_payments UNION ALL "
                       "SELECT order_id, epoch_us(ts), 1, receipt_id FROM wallet_receipts")
    return reconciled(rows)


def reconciled(rows):
    out = []
    for order, rs in _by_key(rows).items():
        rs.sort(key=lambda r: (r[1], r[2], r[3]))
        pending = None

        def expire(p):
            if p[2] == 0:
                out.append((order, "app_only", "app", p[3], None, p[1], None))
            else:
                out.append((order, "wallet_only", "wallet", None, p[3], None, p[1]))

        for r in rs:
            if pending and r[1] > pending[1] + 5 * S:
                expire(pending)
                pending = None
            if pending is None or pending[2] == r[2]:
                pending = r
                continue
            a, w = (pending, r) if pending[2] == 0 else (r, pending)
            out.append((order, "matched", "app" if pending[2] == 0 else "wallet", a[3], w[3], a[1], w[1]))
            pending = None
        if pending:
            expire(pending)
    return out


def rise_replay(base):
    rows = _rows(base, "SELECT sensor_id, epoch_us(ts), reading_id, temperature FROM sensor_readings "
                       "WHERE temperature IS NOT NULL AND NOT isnan(temperature)")
    return risen(rows)


def risen(rows):
    out = []
    for sensor, rs in _by_key(rows).items():
        rs.sort(key=lambda r: (r[1], r[2]))
        prev, pending = None, None
        for _, t, rid, v in rs:
            if pending and pending[0] < t:
                out.append((sensor, pending[0], pending[1]))
                pending, prev = None, None
            if prev is not None:
                if v > prev and pending is None:
                    pending = (t + S, rid)
                elif v < prev:
                    pending = None
            prev = v
        if pending:
            out.append((sensor, pending[0], pending[1]))
    return out


def throttle_replay(rs, period):
    """(fire time, last row) per firing of a throttle timer over rows sorted by time."""
    fires, fire, last = [], None, None
    for r in rs:
        if fire is not None and r[1] > fire:
            fires.append((fire, last))
            fire = None
        if fire is None:
            fire = r[1] + period
        last = r
    if fire is not None:
        fires.append((fire, last))
    return fires


def allowed_lateness_replay(rows, size, late):
    """Firings of per-url tumbling windows with allowed lateness, replayed row by row; rows without url only move the time."""
    m, fired, counts, out = None, set(), defaultdict(int), []
    for _, url, t in rows:
        w = (url, t // size)
        end = (t // size + 1) * size
        if url is not None and m is not None and end + late <= m:
            m = max(m, t)
            continue
        if url is not None:
            counts[w] += 1
            if w in fired:
                out.append((w, counts[w]))
        m = t if m is None else max(m, t)
        for k in list(counts):
            if k not in fired and (k[1] + 1) * size <= m:
                fired.add(k)
                out.append((k, counts[k]))
    for k in counts:
        if k not in fired:
            out.append((k, counts[k]))
    revisions = defaultdict(int)
    result = []
    for (url, slot), cnt in out:
        result.append((url, slot * size, (slot + 1) * size, revisions[(url, slot)], cnt))
        revisions[(url, slot)] += 1
    return result


@pytest.mark.parametrize("folder", FOLDERS)
def test_payment_reconcile(spark, folder):
    base = data_dir(folder)
    assert_same_rows(spark_rows(payments.payment_reconcile(spark, base).select(
        "order_id", "outcome", "first_side", "payment_id", "receipt_id", "app_ts", "wallet_ts")),
        reconcile_replay(base))


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconcile_summary_hourly(spark, folder):
    base = data_dir(folder)
    hours = defaultdict(lambda: [0, 0, 0])
    for r in reconcile_replay(base):
        first = min(x for x in (r[5], r[6]) if x is not None)
        hours[first // (3600 * S) * 3600 * S][("matched", "app_only", "wallet_only").index(r[1])] += 1
    expected = [(h, *v) for h, v in hours.items()]
    assert_same_rows(spark_rows(payments.reconcile_summary_hourly(spark, base)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_temperature_rise_alert(spark, folder):
    base = data_dir(folder)
    assert_same_rows(spark_rows(sensors.temperature_rise_alert(spark, base)), rise_replay(base))


@pytest.mark.parametrize("folder", FOLDERS)
def test_throttled_latest(spark, folder):
    base = data_dir(folder)
    rows = _rows(base, "SELECT sensor_id, epoch_us(ts), reading_id, temperature FROM sensor_readings")
    expected = []
    for sensor, rs in _by_key(rows).items():
        rs.sort(key=lambda r: (r[1], r[2]))
        expected += [(sensor, fire, last[2], last[3]) for fire, last in throttle_replay(rs, 3 * S)]
    got = spark_rows(sensors.throttled_latest(spark, base))
    assert_same_rows([tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in got],
                     [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in expected])


@pytest.mark.parametrize("folder", FOLDERS)
def test_throttled_stats(spark, folder):
    base = data_dir(folder)
    rows = _rows(base, "SELECT source, epoch_us(ts), seq, value FROM int_feed WHERE value IS NOT NULL")
    expected = []
    for source, rs in _by_key(rows).items():
        rs.sort(key=lambda r: (r[1], r[2]))
        for fire, _ in throttle_replay(rs, 10 * S):
            seen = [r[3] for r in rs if r[1] <= fire]
            total = sum(seen)
            avg = abs(total) // len(seen) * (1 if total >= 0 else -1)
            expected.append((source, fire, max(seen), min(seen), total, len(seen), avg))
    assert_same_rows(spark_rows(feed.throttled_stats(spark, base)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_allowed_lateness_counts(spark, folder):
    base = data_dir(folder)
    rows = _rows(base, "SELECT click_id, url, epoch_us(ts) FROM click_events ORDER BY click_id")
    assert_same_rows(spark_rows(lateness.allowed_lateness_counts(spark, base)),
                     allowed_lateness_replay(rows, 5 * S, 5 * S))


def test_allowed_lateness_example(spark):
    from tidemark.operators.lateness import allowed_lateness
    from pyspark.sql import functions as F

    rows = [(1, "u", 1000), (2, "u", 6000), (3, "u", 2000), (4, "u", 11000), (5, "u", 3000)]
    df = spark.createDataFrame(rows, "click_id long, url string, ms long") \
        .select("click_id", "url", F.timestamp_millis("ms").alias("ts"))
    firings, diverted = allowed_lateness(df, ["url"], "ts", "click_id", "5 seconds", "5 seconds")
    got = sorted((r.window_start.timestamp(), r.revision, r.cnt) for r in firings.collect())
    assert got == [(0.0, 0, 1), (0.0, 1, 2), (5.0, 0, 1), (10.0, 0, 1)]
    assert [r.click_id for r in diverted.collect()] == [5]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_sensor_alert_daily_in_any_session_zone(spark, zone):
    from datetime import date, timedelta

    base = data_dir("sf0.001")
    days = defaultdict(int)
    for sensor, alert_us, _ in rise_replay(base):
        days[(sensor, date(1970, 1, 1) + timedelta(days=alert_us // (86_400 * S)))] += 1
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [(r.sensor_id, r.day, r.alerts) for r in sensors.sensor_alert_daily(spark, base).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(got) == sorted((s, d, n) for (s, d), n in days.items())
