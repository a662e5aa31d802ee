"""User-code operators against direct computations on small inputs built here, odd rows included."""

from collections import defaultdict

from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck, duck_rows, spark_rows
from tidemark.operators import udf
from tidemark.plans import custom


def test_running_reduce_keeps_order_with_many_buckets(spark):
    rows = [(i, "hot" if i % 3 else f"k{i % 2}", chr(97 + i % 26) if i % 11 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, key string, v string")
    out = udf.running_reduce(df, ["key"], "seq", "v", lambda a, b: a + b, "string", rows_per_bucket=7)
    acc, expected = {}, []
    for seq, key, v in rows:
        if v is not None:
            acc[key] = acc.get(key, "") + v if key in acc else v
        expected.append((seq, key, v, acc.get(key)))
    assert_same_rows(spark_rows(out), expected)


def test_window_aggregate_matches_sql(spark):
    base = data_dir("sf0.001")
    sql = """
    SELECT url, make_timestamp(w * 10000000) AS window_start, make_timestamp((w + 1) * 10000000) AS window_end,
           CAST(count(*) AS BIGINT) AS clicks, CAST(count(DISTINCT username) AS BIGINT) AS users
    FROM (SELECT url, username, floor(epoch_us(ts) / 10000000)::BIGINT AS w FROM click_events WHERE url IS NOT NULL)
    GROUP BY url, w"""
    assert_same_rows(spark_rows(custom.window_udaf(spark, base)), duck_rows(duck(base), sql))


def test_window_apply_sees_whole_windows(spark):
    base = data_dir("odd")
    sql = """
    SELECT url, make_timestamp(w * 5000000), make_timestamp((w + 1) * 5000000), CAST(count(*) AS BIGINT),
           arg_min(username, click_id), arg_max(username, click_id)
    FROM (SELECT *, floor(epoch_us(ts) / 5000000)::BIGINT AS w FROM click_events WHERE url IS NOT NULL)
    GROUP BY url, w"""
    got = spark_rows(custom.window_apply(spark, base))
    exp = duck_rows(duck(base), sql)
    assert_same_rows([r[:4] for r in got], [r[:4] for r in exp])


def test_flat_map_one_row_per_parameter(spark):
    # made-up click urls for the test, with odd query strings
    rows = [(1, "./prod?id=1&ref=a"), (2, "./home"), (3, None), (4, "./search?q="), (5, "./x?a=1&a=2")]
    df = spark.createDataFrame(rows, "click_id long, url string")
    out = udf.flat_map(df, custom.query_params, "click_id long, param string, value string")
    assert sorted(spark_rows(out)) == [(1, "id", "1"), (1, "ref", "a"), (4, "q", ""), (5, "a", "1"), (5, "a", "2")]


def test_partition_udf_covers_every_row_once(spark):
    base = data_dir("sf0.001")
    out = custom.partition_udf(spark, base)
    rows = out.where(F.col("click_id").isNotNull())
    assert rows.count() == rows.select("click_id").distinct().count() == spark.read.parquet(
        f"{base}/click_events.parquet").count()
    summaries = out.where(F.col("click_id").isNull()).collect()
    assert sum(int(r.page.split("=")[1]) for r in summaries) == rows.count()


def test_keyed_process_idle_timer_matches_replay(spark):
    base = data_dir("odd")
    got = spark_rows(custom.keyed_process_udf(spark, base))
    rows = duck(base).execute("SELECT username, epoch_us(ts), click_id FROM click_events WHERE username IS NOT NULL")\
        .fetchall()
    by_user = defaultdict(list)
    for u, t, c in rows:
        by_user[u].append((t, c))
    expected = []
    for u, rs in by_user.items():
        rs.sort()
        deadline, last, n = None, None, 0
        for t, c in rs:
            if deadline is not None and t > deadline:
                expected.append((u, deadline, last, n))
                n = 0
            deadline, last, n = t + 10_000_000, c, n + 1
        expected.append((u, deadline, last, n))
    assert_same_rows(got, expected)


def test_histogram_json_format(spark):
    import json

    from tidemark.operators.aggregates import histogram_json, visit_histogram

    # made-up users and urls for the test: quotes, backslashes, control and non-ASCII characters
    rows = [("a", './q?x="1"'), ("a", "./b\\c"), ("a", "./tab\there"), ("a", "./ünï"), ("a", "./ünï"),
            ("b", "./z"), ("b", "./A"), ("c", None), (None, "./n")]
    df = spark.createDataFrame(rows, "username string, url string")
    got = dict(spark_rows(histogram_json(visit_histogram(df, "username", "url"), "username", "visits", "j")))
    counts = defaultdict(lambda: defaultdict(int))
    for u, url in rows:
        if u is not None and url is not None:
            counts[u][url] += 1
    expected = {u: json.dumps(dict(sorted(m.items())), ensure_ascii=False, separators=(",", ":"))
                for u, m in counts.items()}
    assert got == expected


def test_large_integers_stay_exact_next_to_nulls(spark):
    big = 2**60 + 1
    df = spark.createDataFrame([("a", 1, big), ("a", 2, None), ("a", 3, 1)], "k string, n long, v long")
    same = udf.scalar(lambda v: v, "long")
    assert [r[0] for r in df.orderBy("n").select(same("v")).collect()] == [big, None, 1]
    folded = udf.running_reduce(df, ["k"], "n", "v", lambda a, b: a + b, "long")
    assert [r.reduced for r in folded.orderBy("n").collect()] == [big, big, big + 1]
    assert [r.v for r in udf.flat_map(df, lambda row: [(row["v"],)], "v long").collect()] == [big, None, 1]


def test_window_aggregate_ships_accumulators_before_they_pile_up(spark):
    class Live:
        count = 0

    class Accumulator(list):
        """Holds how many accumulators were live when it was made; being pickled ends its own life."""

        def __init__(self):
            Live.count += 1
            super().__init__([Live.count])

        def __reduce__(self):
            Live.count -= 1
            return list, (tuple(self),)

    df = spark.range(0, 60_000, numPartitions=1).select(F.lit("k").alias("k"), F.timestamp_seconds("id").alias("ts"))
    out = udf.window_aggregate(df, ["k"], "ts", "1 second", Accumulator, lambda acc, row: acc, lambda a, b: a,
                               lambda acc: (acc[0],), "live long")
    assert out.count() == 60_000 and out.agg(F.max("live")).first()[0] <= 20_000
