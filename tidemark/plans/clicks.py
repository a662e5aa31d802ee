"""Jobs over the click stream: windows, sessions, running counts, histograms and follow-ups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import micros, plus, ts_micros
from tidemark.operators import aggregates, joins, ranking, scan, table_functions, timers, windows
from tidemark.operators.transforms import rebalance
from tidemark.session import output_dir
from tidemark.sources import jdbc
from tidemark.sources.tables import read_table, table_path

CLICK_COLUMNS = ("click_id", "username", "url", "ts", "arrival_ts")


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_events")


def user_clicks_filter(spark: SparkSession, base_dir: str, username: str = "sitewatch_bot") -> DataFrame:
    """All clicks of one user, matched exactly (case and blanks matter)."""
    return _clicks(spark, base_dir).where(F.col("username") == F.lit(username))


USER_CLICKS_FILTER_SQL = """
SELECT click_id, username, url, ts, arrival_ts FROM click_events WHERE username = 'sitewatch_bot'
"""


def tumbling_url_counts(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Clicks per URL in event-time tumbling windows."""
    clicks = _clicks(spark, base_dir).where(F.col("url").isNotNull())
    return windows.tumbling_count(clicks, ["url"], "ts", size)


TUMBLING_URL_COUNTS_SQL = """
SELECT url, make_timestamp(w * 5000000) AS window_start, make_timestamp((w + 1) * 5000000) AS window_end,
       CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT url, floor(epoch_us(ts) / 5000000)::BIGINT AS w FROM click_events WHERE url IS NOT NULL)
GROUP BY url, w
"""


def arrival_tumbling_url_counts(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Clicks per URL in processing-time tumbling windows over the recorded arrival time."""
    clicks = _clicks(spark, base_dir).where(F.col("url").isNotNull())
    return windows.tumbling_count(clicks, ["url"], "arrival_ts", size)


ARRIVAL_TUMBLING_URL_COUNTS_SQL = """
SELECT url, make_timestamp(w * 5000000) AS window_start, make_timestamp((w + 1) * 5000000) AS window_end,
       CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT url, floor(epoch_us(arrival_ts) / 5000000)::BIGINT AS w FROM click_events WHERE url IS NOT NULL)
GROUP BY url, w
"""


def arrival_sliding_url_counts(spark: SparkSession, base_dir: str, size: str = "10 seconds",
                               slide: str = "5 seconds") -> DataFrame:
    """Clicks per URL in processing-time sliding windows over the recorded arrival time."""
    clicks = _clicks(spark, base_dir).where(F.col("url").isNotNull())
    return windows.sliding_count(clicks, ["url"], "arrival_ts", size, slide)


ARRIVAL_SLIDING_URL_COUNTS_SQL = """
SELECT url, make_timestamp(w * 5000000) AS window_start, make_timestamp(w * 5000000 + 10000000) AS window_end,
       CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT url, floor(epoch_us(arrival_ts) / 5000000)::BIGINT - i AS w
      FROM click_events, range(2) t(i) WHERE url IS NOT NULL)
GROUP BY url, w
"""


def window_members(spark: SparkSession, base_dir: str, size: str = "10 seconds") -> DataFrame:
    """Per URL and processing-time window: click count and usernames in arrival order."""
    clicks = _clicks(spark, base_dir).where(F.col("url").isNotNull())
    return windows.window_members(clicks, ["url"], "arrival_ts", size, "username", "click_id")


WINDOW_MEMBERS_SQL = """
SELECT url, make_timestamp(w * 10000000) AS window_start, make_timestamp((w + 1) * 10000000) AS window_end,
       CAST(count(*) AS BIGINT) AS cnt,
       coalesce(string_agg(username, ',' ORDER BY click_id) FILTER (WHERE username IS NOT NULL), '') AS members
FROM (SELECT *, floor(epoch_us(arrival_ts) / 10000000)::BIGINT AS w FROM click_events WHERE url IS NOT NULL)
GROUP BY url, w
"""


def click_sessions(spark: SparkSession, base_dir: str, gap: str = "5 seconds") -> DataFrame:
    """Per-user event-time sessions with an inactivity gap."""
    clicks = _clicks(spark, base_dir).where(F.col("username").isNotNull())
    return windows.sessionize(clicks, ["username"], "ts", gap, "click_id")


def _sessions_sql(ts: str, gap_us: int) -> str:
    return f"""
WITH o AS (
  SELECT username, {ts} AS t,
         lag({ts}) OVER (PARTITION BY username ORDER BY {ts}, click_id) AS prev
  FROM click_events WHERE username IS NOT NULL),
s AS (
  SELECT username, t,
         sum(CASE WHEN prev IS NULL OR epoch_us(t) - epoch_us(prev) > {gap_us} THEN 1 ELSE 0 END)
           OVER (PARTITION BY username ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
  FROM o)
SELECT username, min(t) AS session_start, make_timestamp(epoch_us(max(t)) + {gap_us}) AS session_end,
       CAST(count(*) AS BIGINT) AS cnt
FROM s GROUP BY username, sid
"""


CLICK_SESSIONS_SQL = _sessions_sql("ts", 5_000_000)


def arrival_click_sessions(spark: SparkSession, base_dir: str, gap: str = "10 seconds") -> DataFrame:
    """Per-user processing-time sessions over the recorded arrival time."""
    clicks = _clicks(spark, base_dir).where(F.col("username").isNotNull())
    return windows.sessionize(clicks, ["username"], "arrival_ts", gap, "click_id")


ARRIVAL_CLICK_SESSIONS_SQL = _sessions_sql("arrival_ts", 10_000_000)


def running_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every click, the user's clicks so far in arrival order."""
    clicks = _clicks(spark, base_dir).where(F.col("username").isNotNull()).select("click_id", "username")
    return aggregates.running_count(clicks, ["username"], "click_id")


RUNNING_PAGE_VIEWS_SQL = """
SELECT click_id, username,
       CAST(count(*) OVER (PARTITION BY username ORDER BY click_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cnt
FROM click_events WHERE username IS NOT NULL
"""


def click_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running clicks-per-user count as ``+I``, ``-U`` and ``+U`` changelog rows."""
    counts = running_page_views(spark, base_dir)
    return aggregates.changelog(counts, ["username"], "cnt", "click_id")


CLICK_COUNT_CHANGELOG_SQL = """
WITH c AS (
  SELECT click_id, username, count(*) OVER (PARTITION BY username ORDER BY click_id ROWS UNBOUNDED PRECEDING) AS n
  FROM click_events WHERE username IS NOT NULL)
SELECT click_id, '+I' AS op, username, CAST(n AS BIGINT) AS cnt FROM c WHERE n = 1
UNION ALL SELECT click_id, '-U', username, CAST(n - 1 AS BIGINT) FROM c WHERE n > 1
UNION ALL SELECT click_id, '+U', username, CAST(n AS BIGINT) FROM c WHERE n > 1
"""


def click_count_sql(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks per user with SQL DDL: a declared source, a declared sink and one INSERT.

    The sink is a Parquet table in a fresh folder; the statement counts
    non-null urls per username (null usernames form one group).
    """
    out = out_dir or output_dir(spark, "click_count_sql")
    suffix = uuid.uuid4().hex[:12]
    source, sink = f"click_source_{suffix}", f"click_counts_{suffix}"
    spark.sql(f"CREATE TEMPORARY VIEW {source} (username STRING, url STRING) "
              f"USING parquet OPTIONS (path '{table_path(base_dir, 'click_events')}')")
    spark.sql(f"CREATE TABLE {sink} (username STRING, cnt BIGINT) USING parquet LOCATION '{out}/counts'")
    spark.sql(f"INSERT INTO {sink} SELECT username, COUNT(url) FROM {source} GROUP BY username")
    schema = spark.table(sink).schema
    spark.sql(f"DROP TABLE {sink}")  # the files stay
    spark.catalog.dropTempView(source)
    return spark.read.schema(schema).parquet(f"{out}/counts")


CLICK_COUNT_SQL_SQL = """
SELECT username, CAST(count(url) AS BIGINT) AS cnt FROM click_events GROUP BY username
"""


def visit_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, a map from each visited URL to its number of visits."""
    return aggregates.visit_histogram(_clicks(spark, base_dir), "username", "url")


VISIT_HISTOGRAM_SQL = """
SELECT username, map_from_entries(list(struct_pack(k := url, v := n))) AS visits
FROM (SELECT username, url, CAST(count(*) AS BIGINT) AS n FROM click_events
      WHERE username IS NOT NULL AND url IS NOT NULL GROUP BY username, url)
GROUP BY username
"""


def visit_histogram_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-user visit histogram as a JSON object with keys in code-point order."""
    return aggregates.histogram_json(visit_histogram(spark, base_dir), "username", "visits", "visits_json")


def event_followups(spark: SparkSession, base_dir: str, after_ms: int = 9_999) -> DataFrame:
    """Per user, one event-time follow-up per distinct due time, with the clicks that asked for it."""
    clicks = _clicks(spark, base_dir).where(F.col("username").isNotNull())
    fire = F.timestamp_micros(ts_micros(F.col("ts")) + F.lit(after_ms * 1_000))
    return clicks.groupBy("username", fire.alias("fire_ts")).agg(F.count(F.lit(1)).alias("n_requests"))


EVENT_FOLLOWUPS_SQL = """
SELECT username, make_timestamp(epoch_us(ts) + 9999000) AS fire_ts, CAST(count(*) AS BIGINT) AS n_requests
FROM click_events WHERE username IS NOT NULL GROUP BY ALL
"""


def arrival_followups(spark: SparkSession, base_dir: str, after: str = "10 seconds") -> DataFrame:
    """Every click on arrival, plus one follow-up per distinct arrival time plus ``after``."""
    clicks = _clicks(spark, base_dir)
    rows = clicks.select(F.lit("row").alias("kind"), "click_id", F.col("arrival_ts").alias("fire_ts"))
    follow = clicks.select(plus(F.col("arrival_ts"), after).alias("fire_ts")).distinct() \
        .select(F.lit("followup").alias("kind"), F.lit(None).cast("long").alias("click_id"), "fire_ts")
    return rows.unionByName(follow)


ARRIVAL_FOLLOWUPS_SQL = """
SELECT 'row' AS kind, click_id, arrival_ts AS fire_ts FROM click_events
UNION ALL
SELECT DISTINCT 'followup', CAST(NULL AS BIGINT), make_timestamp(epoch_us(arrival_ts) + 10000000) FROM click_events
"""


def rebalance_rows(spark: SparkSession, base_dir: str, partitions: int = 16,
                   out_dir: str | None = None) -> DataFrame:
    """Every click spread evenly over ``partitions`` partitions, tagged and written as that many files."""
    out = out_dir or output_dir(spark, "rebalance_rows")
    spread = rebalance(_clicks(spark, base_dir), partitions).withColumn(
        "partition_id", F.spark_partition_id())
    spread.write.parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows").select(*CLICK_COLUMNS, "partition_id")


def early_window_counts(spark: SparkSession, base_dir: str, size: str = "10 seconds",
                        tick: str = "1 second") -> DataFrame:
    """Global tumbling windows reporting the running count at each whole tick, plus a final total."""
    return windows.early_window_counts(_clicks(spark, base_dir), "ts", size, tick)


EARLY_WINDOW_COUNTS_SQL = """
WITH c AS (SELECT epoch_us(ts) AS t, floor(epoch_us(ts) / 10000000)::BIGINT * 10000000 AS ws FROM click_events),
w AS (SELECT ws, min(t) AS f, count(*) AS total FROM c GROUP BY ws),
ticks AS (
  SELECT ws, tick FROM w,
       LATERAL (SELECT unnest(range(floor(f / 1000000)::BIGINT * 1000000 + 1000000, ws + 10000000, 1000000)) AS tick))
SELECT make_timestamp(ticks.ws) AS window_start, make_timestamp(ticks.ws + 10000000) AS window_end,
       make_timestamp(tick) AS tick,
       CAST((SELECT count(*) FROM c WHERE c.ws = ticks.ws AND c.t <= ticks.tick) AS BIGINT) AS cnt,
       false AS is_final
FROM ticks
UNION ALL
SELECT make_timestamp(ws), make_timestamp(ws + 10000000), make_timestamp(ws + 10000000), CAST(total AS BIGINT), true
FROM w
"""


def control_filtered_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks of the user selected by the control table at the click's event time."""
    clicks = _clicks(spark, base_dir)
    control = read_table(spark, base_dir, "user_filters")
    return joins.control_filter(clicks, control, value="username", ts="ts", control_order="filter_id")


CONTROL_FILTERED_CLICKS_SQL = """
WITH f AS (
  SELECT username, ts AS since, lead(ts) OVER (ORDER BY ts, filter_id) AS until FROM user_filters)
SELECT c.click_id, c.username, c.url, c.ts, c.arrival_ts
FROM click_events c JOIN f ON c.username = f.username
WHERE f.username <> '' AND c.ts >= f.since AND (f.until IS NULL OR c.ts < f.until)
"""


def click_last_url_upsert(spark: SparkSession, base_dir: str, url: str | None = None,
                          table: str = "user_last_url", dialect: str = "standard",
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Upsert each user's most recent URL into an external relational table; returns its content.

    ``url`` is a JDBC URL; without one a fresh embedded in-memory Derby
    database is used, which only this Spark process can see. Re-running on
    the same input leaves the table unchanged. The table is keyed on the
    username's exact bytes (``user_key``), so names differing only in case
    or trailing blanks stay separate users even where the database pads or
    folds strings.
    """
    url = url or f"jdbc:derby:memory:tidemark_{uuid.uuid4().hex[:12]};create=true"
    clicks = _clicks(spark, base_dir).where(F.col("username").isNotNull())
    latest = clicks.groupBy("username").agg(F.max_by("url", "click_id").alias("url"))
    keyed = jdbc.exact_key(latest, ["username"], "user_key").select("user_key", "username", "url")
    jdbc.upsert(keyed, url, table, keys=["user_key"], dialect=dialect, properties=properties)
    return jdbc.read(spark, url, table, properties=properties).select("username", "url")


CLICK_LAST_URL_UPSERT_SQL = """
SELECT username, (list(url ORDER BY click_id DESC))[1] AS url FROM click_events WHERE username IS NOT NULL GROUP BY username
"""


def top_urls_hourly(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked URLs per event-time hour (ties by URL), with their click counts."""
    clicks = _clicks(spark, base_dir).where(F.col("url").isNotNull())
    counts = windows.tumbling_count(clicks, ["url"], "ts", "1 hour")
    return ranking.top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("url").asc()], n) \
        .select("window_start", "window_end", "rank", "url", "cnt")


TOP_URLS_HOURLY_SQL = """
WITH c AS (SELECT url, floor(epoch_us(ts) / 3600000000)::BIGINT AS h, count(*) AS cnt
           FROM click_events WHERE url IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY cnt DESC, url) AS rk FROM c)
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       CAST(rk AS INTEGER) AS rank, url, CAST(cnt AS BIGINT) AS cnt
FROM r WHERE rk <= 3
"""


def page_transitions(spark: SparkSession, base_dir: str, gap: str = "5 seconds") -> DataFrame:
    """How often users go from one URL straight to the next within a session, and each next URL's share.

    Two neighbouring clicks of a user at most ``gap`` apart are one transition.
    """
    clicks = _clicks(spark, base_dir).where(F.col("username").isNotNull() & F.col("url").isNotNull()) \
        .select("username", "url", "ts", "click_id")
    steps = scan.neighbors(clicks, ["username"], [F.col("ts"), F.col("click_id")], ["url", "ts"],
                           scan.order_buckets(clicks, "ts"), lags=1)
    near = ts_micros(F.col("ts")) - ts_micros(F.col("lag1_ts")) <= F.lit(micros(gap))
    counts = steps.where(near).groupBy(F.col("lag1_url").alias("from_url"), F.col("url").alias("to_url")) \
        .agg(F.count(F.lit(1)).alias("cnt"))
    return counts.withColumn("share", F.col("cnt") / F.sum("cnt").over(Window.partitionBy("from_url")))


PAGE_TRANSITIONS_SQL = """
WITH s AS (
  SELECT url, ts, lag(url) OVER w AS from_url, lag(ts) OVER w AS before
  FROM click_events WHERE username IS NOT NULL AND url IS NOT NULL
  WINDOW w AS (PARTITION BY username ORDER BY ts, click_id)),
t AS (SELECT from_url, url AS to_url, count(*) AS cnt FROM s WHERE epoch_us(ts) - epoch_us(before) <= 5000000 GROUP BY ALL)
SELECT from_url, to_url, cnt, cnt / sum(cnt) OVER (PARTITION BY from_url) AS share FROM t
"""


#: Paths of the table {clicks}; ``visit`` tells apart what may run in different tasks.
FORWARD_CLICK_PATHS = """
SELECT * FROM forward_paths(TABLE(SELECT username, visit, click_id, url, unix_micros(ts) AS us FROM {clicks})
                            PARTITION BY (username, visit) ORDER BY (us, click_id), :pause)
"""


def forward_click_paths(spark: SparkSession, base_dir: str, pause: str = "5 seconds") -> DataFrame:
    """Every path that users walk forward through the site, by the SQL table function ``forward_paths``.

    Users are also partitioned at their pauses, where paths end anyway, so that a busy account is not one task.
    """
    table_functions.register(spark)
    clicks = _clicks(spark, base_dir).where(F.col("username").isNotNull() & F.col("url").isNotNull())
    visits = timers.gap_segments(clicks, ["username"], "ts", [F.col("ts"), F.col("click_id")], pause)
    return spark.sql(FORWARD_CLICK_PATHS, args={"pause": micros(pause)}, clicks=visits.withColumnRenamed(timers.SEGMENT, "visit"))
