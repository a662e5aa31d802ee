"""Click jobs written with user code, one per kind of user-code operator.

Each shows how a team plugs its own Python into the engine: the operator
handles batching, partitioning and state; the user function only sees
values, rows or pandas frames.
"""

from __future__ import annotations

from urllib.parse import parse_qsl

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import micros
from tidemark.operators import timers, udf
from tidemark.sources.tables import read_table


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_events")


def page_of(url: str | None) -> str | None:
    """The page of a click URL: its path without query, tracking suffix or trailing '/', lower-cased."""
    if url is None:
        return None
    path = url.split("?", 1)[0].split("&", 1)[0].rstrip("/")
    return path.lower()


def user_key(username: str | None) -> str | None:
    """A grouping key for a username: trimmed and case-folded."""
    return None if username is None else username.strip().casefold()


def scalar_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map (page of the url), key extraction (normalised user) and a filter (clicks that have a page)."""
    clicks = _clicks(spark, base_dir)
    mapped = clicks.select("click_id", "username", "url",
                           udf.scalar(page_of, "string")(F.col("url")).alias("page"),
                           udf.scalar(user_key, "string")(F.col("username")).alias("user_key"))
    return mapped.where(F.col("page").isNotNull())


def query_params(row: dict):
    """One output row per query parameter of the click's url; none when it has no query."""
    url = row["url"]
    if url is None or "?" not in url:
        return []
    return [(row["click_id"], name, value) for name, value in parse_qsl(url.split("?", 1)[1], keep_blank_values=True)]


def flat_map_udtf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every query parameter of every click url as its own row."""
    clicks = _clicks(spark, base_dir).select("click_id", "url")
    return udf.flat_map(clicks, query_params, "click_id long, param string, value string")


def partition_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: set up a page lookup once, tag each click with the task that handled it, then report.

    Every click row comes back with its page, partition and attempt; each
    partition adds one summary row (``click_id`` null) with its row count.
    """
    clicks = _clicks(spark, base_dir).select("click_id", "url")

    def setup(ctx):
        return {"pages": {}, "rows": 0}

    def process(state, pdf: pd.DataFrame, ctx) -> pd.DataFrame:
        pages = state["pages"]
        out = []
        for cid, url in zip(pdf["click_id"].tolist(), pdf["url"].tolist()):
            if url not in pages:
                pages[url] = page_of(url)
            out.append((cid, pages[url], ctx.partitionId(), ctx.attemptNumber()))
        state["rows"] += len(out)
        return pd.DataFrame(out, columns=["click_id", "page", "partition_id", "attempt"])

    def teardown(state, ctx) -> pd.DataFrame:
        return pd.DataFrame([(None, f"rows={state['rows']}", ctx.partitionId(), ctx.attemptNumber())],
                            columns=["click_id", "page", "partition_id", "attempt"])

    return udf.map_partitions(clicks, setup, process, teardown,
                              "click_id long, page string, partition_id int, attempt int")


def reduce_by_key_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user in arrival order, a running reduce of url lengths with a user function (a + b)."""
    clicks = _clicks(spark, base_dir).where(F.col("username").isNotNull()) \
        .select("click_id", "username", F.length("url").cast("long").alias("url_chars"))
    return udf.running_reduce(clicks, ["username"], "click_id", "url_chars", lambda a, b: a + b, "long",
                              name="chars_so_far")


class PageAccumulator:
    """Clicks and distinct users of a window: a mergeable accumulator."""

    def __init__(self):
        self.clicks = 0
        self.users = set()


def _acc_add(acc: PageAccumulator, row: dict) -> PageAccumulator:
    acc.clicks += 1
    if row["username"] is not None:
        acc.users.add(row["username"])
    return acc


def _acc_merge(a: PageAccumulator, b: PageAccumulator) -> PageAccumulator:
    a.clicks += b.clicks
    a.users |= b.users
    return a


def window_udaf(spark: SparkSession, base_dir: str, size: str = "10 seconds") -> DataFrame:
    """Per url and tumbling window: clicks and distinct users from a user accumulator."""
    clicks = _clicks(spark, base_dir).where(F.col("url").isNotNull()).select("url", "username", "ts")
    return udf.window_aggregate(clicks, ["url"], "ts", size, PageAccumulator, _acc_add, _acc_merge,
                                lambda acc: (acc.clicks, len(acc.users)), "clicks long, users long")


def window_apply(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per url and tumbling window, user code over all its rows: bounds, count, first and last visitor."""
    clicks = _clicks(spark, base_dir).where(F.col("url").isNotNull()).select("click_id", "url", "username", "ts")

    def describe(key, start_us, end_us, rows: list[dict]) -> list[tuple]:
        return [(key[0], start_us, end_us, len(rows), rows[0]["username"], rows[-1]["username"])]

    out = udf.window_apply(clicks, ["url"], "ts", size, describe,
                           "url string, start_us long, end_us long, cnt long, first_user string, last_user string",
                           sort=["click_id"])
    return out.select("url", F.timestamp_micros("start_us").alias("window_start"),
                      F.timestamp_micros("end_us").alias("window_end"), "cnt", "first_user", "last_user")


class IdleTimer(timers.Machine):
    """Each click (re)arms an inactivity timer; when it fires, report the user's last click."""

    def __init__(self, key: tuple, idle_us: int):
        super().__init__(key)
        self.idle_us = idle_us
        self.due = None
        self.last = None
        self.clicks = 0

    def _fire(self):
        return (self.key[0], self.due, self.last, self.clicks)

    def step(self, row: tuple) -> list[tuple]:
        t, click_id = row
        out = []
        if self.due is not None and t > self.due:
            out.append(self._fire())
            self.clicks = 0
        self.due, self.last = t + self.idle_us, click_id
        self.clicks += 1
        return out

    def deadline(self) -> int | None:
        return self.due

    def on_timer(self, now_us: int) -> list[tuple]:
        out, self.due, self.clicks = self.finish(), None, 0
        return out

    def finish(self) -> list[tuple]:
        return [self._fire()] if self.due is not None else []


def keyed_process_udf(spark: SparkSession, base_dir: str, idle: str = "10 seconds") -> DataFrame:
    """Per user, an event-time inactivity timer in user code: one row when a burst of clicks goes quiet."""
    idle_us = micros(idle)
    clicks = _clicks(spark, base_dir).where(F.col("username").isNotNull()) \
        .select("username", "ts", "click_id", F.unix_micros("ts").alias("t"))
    out = udf.keyed_process(clicks, ["username"], "ts", ["ts", "click_id"], ["t", "click_id"],
                            lambda key: IdleTimer(key, idle_us),
                            "username string, fire_us long, last_click_id long, clicks long", idle_reset=idle)
    return out.select("username", F.timestamp_micros("fire_us").alias("fire_ts"), "last_click_id", "clicks")


class LastProduct(timers.Machine):
    """Shared per-user state over two inputs: product views (side 0) set it, cart clicks (side 1) read it."""

    def __init__(self, key: tuple, ttl_us: int):
        super().__init__(key)
        self.ttl_us = ttl_us
        self.product = None

    def step(self, row: tuple) -> list[tuple]:
        side, t, click_id, url = row
        if side == 0:
            self.product = (t, url)
            return []
        if self.product is not None and t - self.product[0] <= self.ttl_us:
            return [(self.key[0], click_id, self.product[1], (t - self.product[0]) // 1000)]
        return [(self.key[0], click_id, None, None)]


def co_process_udf(spark: SparkSession, base_dir: str, ttl: str = "30 minutes") -> DataFrame:
    """Each cart click with the product the same user viewed last (within ``ttl``), from shared keyed state."""
    ttl_us = micros(ttl)
    clicks = _clicks(spark, base_dir).where(F.col("username").isNotNull()) \
        .select("username", "ts", "click_id", "url")
    views = clicks.where(F.col("url").startswith("./prod"))
    carts = clicks.where(F.col("url").startswith("./cart"))
    out = udf.co_process(views, carts, ["username"], "ts", "click_id", ["url"],
                         lambda key: LastProduct(key, ttl_us),
                         "username string, cart_click_id long, product_url string, since_view_ms long",
                         idle_reset=ttl)
    return out
