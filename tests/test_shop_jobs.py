"""Jobs without a SQL statement, against plain Python versions of their rules."""

from collections import defaultdict

import pytest

from compare import data_dir, duck
from tidemark.operators import timers
from tidemark.plans import clicks, custom, graph, orders, shoppers


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_visitors_of_stored_hours(spark, folder):
    exact = {(p, d): n for p, d, n in duck(data_dir(folder)).execute("""
        SELECT period, CAST(date_trunc(period, DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER)) AS DATE), count(DISTINCT user_id)
        FROM user_behavior, (VALUES ('day'), ('week')) p(period) WHERE behavior = 'pv' AND ts BETWEEN 0 AND 253402300799 GROUP BY ALL
    """).fetchall()}
    found = {(r.period, r.period_start): r.uv_approx for r in shoppers.visitor_rollup(spark, data_dir(folder)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(2, 0.03 * n) for k, n in exact.items())


def _forward_paths(rows, pause):
    path, last, grown, before = [], None, False, None
    for t, click, url in sorted(rows):
        if before is not None and t - before > pause:
            if grown:
                yield last, path
            path, grown = [], False
        before = t
        if url not in path:
            path, last, grown = [*path, url], click, True
        elif url != path[-1]:
            if grown:
                yield last, path
            path, grown = path[:path.index(url) + 1], False
    if grown:
        yield last, path


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_forward_click_paths(spark, folder):
    users = defaultdict(list)
    for user, *click in duck(data_dir(folder)).execute(
            "SELECT username, epoch_us(ts), click_id, url FROM click_events WHERE username IS NOT NULL AND url IS NOT NULL").fetchall():
        users[user].append(click)
    expected = sorted((user, last, path) for user, rows in users.items() for last, path in _forward_paths(rows, 5_000_000))
    assert sorted((r.username, r.last_id, r.urls) for r in clicks.forward_click_paths(spark, data_dir(folder)).collect()) == expected


def test_step_order_with_cycles(spark):
    edges = ["ab", "bc", "ac", "cd", "ac", "xy", "yz", "zx", "zp", "pq", "qq", "qr", "xb2", "mn", "nm", "ym"]
    found = {r.step: r for r in graph.step_order(spark.createDataFrame([(e[0], e[1:]) for e in edges], "src string, dst string")).collect()}
    assert {s: r.level for s, r in found.items() if r.level is not None} == {"a": 0, "b": 1, "c": 2, "d": 3}
    assert found["d"].chain == ["a", "b", "c", "d"] and not found["d"].in_cycle
    assert {s for s, r in found.items() if r.in_cycle} == set("xyzqmn")
    assert {s for s, r in found.items() if r.level is None and r.chain is None} == {*"xyzpqrmn", "b2"}
    assert graph.step_order(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_changes_rebuild_the_table_of_open_orders(spark):
    table = {}
    changes = orders.open_orders_changelog(spark, data_dir("odd")).collect()
    for r in sorted(changes, key=lambda r: (r.event_id, r.op != "-U")):
        if r.op in ("-U", "-D"):
            assert table.pop(r.order_id) == r.status
        else:
            assert r.order_id not in table
            table[r.order_id] = r.status
    latest = duck(data_dir("odd")).execute("""
        SELECT order_id, arg_max(event_type, (ts, event_id)) FROM order_events
        WHERE event_type IN ('create', 'pay', 'ship', 'cancel') GROUP BY order_id""").fetchall()
    assert table == {order: kind for order, kind in latest if kind in ("create", "pay")}


def test_throttle_of_a_key_that_never_pauses(spark):
    """Made-up readings: one key without a pause, in more rows than a bucket holds, next to a quiet one."""
    rows = [(i, "busy", 130 * i + i * i % 7) for i in range(700)] + [(1000 + i, "quiet", 5000 * i) for i in range(9)]
    df = spark.createDataFrame(rows, "id long, key string, ms long").selectExpr("id", "key", "timestamp_millis(ms) AS ts")
    expected = []
    for key in ("busy", "quiet"):
        fire = last = None
        for i, k, ms in rows:
            if k == key:
                if fire is not None and ms > fire:
                    expected.append((fire, last))
                    fire = None
                fire, last = fire or ms + 1000, i
        expected.append((fire, last))
    for rows_per_bucket in (40, 10_000):
        fired = timers.period_firings(df, ["key"], "ts", "id", "1 second", rows_per_bucket)
        assert sorted(map(tuple, fired.selectExpr("unix_millis(fire_ts)", "id").collect())) == sorted(expected)


@pytest.mark.parametrize("rows_per_bucket", [3, 10_000])
def test_throttle_of_repeated_rows_and_rows_without_a_key(spark, rows_per_bucket):
    rows = [(i, "a" if i % 2 else None, 400 * i) for i in range(12)]
    df = spark.createDataFrame([*rows, rows[3], rows[4]], "id long, key string, ms long").selectExpr("id", "key", "timestamp_millis(ms) AS ts")
    throttled = lambda rows: [tuple(r) for r in timers.period_firings(rows, ["key"], "ts", "id", "1 second", rows_per_bucket)
                              .selectExpr("key", "unix_millis(fire_ts)", "id").orderBy("id").collect()]
    assert throttled(df) == [(None, 1000, 2), ("a", 1400, 3), ("a", 1400, 3), (None, 2600, 6), ("a", 3000, 7), (None, 4200, 10), ("a", 4600, 11)]
    assert throttled(df.limit(0)) == []


def test_cart_clicks_know_the_last_product(spark):
    users = defaultdict(list)
    for user, *click in duck(data_dir("odd")).execute(
            "SELECT username, epoch_us(ts), click_id, url FROM click_events WHERE username IS NOT NULL AND url IS NOT NULL").fetchall():
        users[user].append(click)
    expected = []
    for user, rows in users.items():
        seen = None
        for t, side, click, url in sorted((t, url.startswith("./cart"), c, url) for t, c, url in rows if url.startswith(("./prod", "./cart"))):
            if not side:
                seen = (t, url)
            elif seen and t - seen[0] <= 1_800_000_000:
                expected.append((user, click, seen[1], (t - seen[0]) // 1000))
            else:
                expected.append((user, click, None, None))
    assert sorted(map(tuple, custom.co_process_udf(spark, data_dir("odd")).collect()), key=lambda r: r[1]) == sorted(expected, key=lambda r: r[1])
