"""Login-pattern jobs: three straight failures, as columns, as a list and as a state machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import patterns, scan
from tidemark.sources.tables import read_table

FAIL = "fail"


def _logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "login_events").select("login_id", "user_id", "status", "ts")


def _three_in_a_row(spark: SparkSession, base_dir: str) -> DataFrame:
    logins = _logins(spark, base_dir)
    return patterns.consecutive(logins, ["user_id"], [F.col("ts"), F.col("login_id")], "ts",
                                F.coalesce(F.col("status") == FAIL, F.lit(False)), 3, ["login_id", "ts"])


def login_three_fails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of three adjacent failed logins of one user (runs overlap)."""
    m = _three_in_a_row(spark, base_dir)
    return m.select("user_id", F.col("lag2_login_id").alias("first_id"), F.col("lag1_login_id").alias("second_id"),
                    F.col("login_id").alias("third_id"), F.col("lag2_ts").alias("first_ts"),
                    F.col("lag1_ts").alias("second_ts"), F.col("ts").alias("third_ts"))


LOGIN_THREE_FAILS_SQL = """
WITH o AS (
  SELECT user_id, login_id, ts, coalesce(status = 'fail', false) AS f,
         lag(login_id, 1) OVER w AS id1, lag(login_id, 2) OVER w AS id2, lag(ts, 1) OVER w AS ts1,
         lag(ts, 2) OVER w AS ts2, lag(coalesce(status = 'fail', false), 1) OVER w AS f1,
         lag(coalesce(status = 'fail', false), 2) OVER w AS f2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id))
SELECT user_id, id2 AS first_id, id1 AS second_id, login_id AS third_id, ts2 AS first_ts, ts1 AS second_ts,
       ts AS third_ts
FROM o WHERE f AND f1 AND f2
"""


def login_repeated_fails(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same matches with the three login ids returned as one ordered list."""
    m = _three_in_a_row(spark, base_dir)
    return m.select("user_id", F.col("lag2_login_id").alias("first_id"),
                    F.array("lag2_login_id", "lag1_login_id", "login_id").alias("login_ids"))


LOGIN_REPEATED_FAILS_SQL = """
WITH o AS (
  SELECT user_id, login_id, coalesce(status = 'fail', false) AS f,
         lag(login_id, 1) OVER w AS id1, lag(login_id, 2) OVER w AS id2,
         lag(coalesce(status = 'fail', false), 1) OVER w AS f1, lag(coalesce(status = 'fail', false), 2) OVER w AS f2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id))
SELECT user_id, id2 AS first_id, [id2, id1, login_id] AS login_ids FROM o WHERE f AND f1 AND f2
"""


def login_state_machine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts of the per-user login machine in arrival order.

    States INITIAL, S1, S2: a failure moves one step on, anything else goes
    back to INITIAL, and a failure in S2 alerts and stays. So a failure
    alerts exactly when the user's two previous rows in arrival order were
    failures too, which is what this computes.
    """
    logins = _logins(spark, base_dir)
    m = patterns.consecutive(logins, ["user_id"], [F.col("login_id")], "login_id",
                             F.coalesce(F.col("status") == FAIL, F.lit(False)), 3, [])
    return m.select("user_id", "login_id", "ts")


LOGIN_STATE_MACHINE_SQL = """
WITH o AS (
  SELECT user_id, login_id, ts, coalesce(status = 'fail', false) AS f,
         lag(coalesce(status = 'fail', false), 1) OVER w AS f1, lag(coalesce(status = 'fail', false), 2) OVER w AS f2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY login_id))
SELECT user_id, login_id, ts FROM o WHERE f AND f1 AND f2
"""


def login_attack_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user with failures: failed logins, three-failure runs, and the first and last failure.

    A security report on top of :func:`login_three_fails`; users are ranked
    by how many runs of three straight failures they show.
    """
    logins = _logins(spark, base_dir)
    failed = logins.where(F.col("status") == FAIL).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("failures"), F.min("ts").alias("first_failure"), F.max("ts").alias("last_failure"))
    runs = _three_in_a_row(spark, base_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("runs"))
    return failed.join(runs, "user_id", "left").select(
        "user_id", "failures", F.coalesce(F.col("runs"), F.lit(0)).alias("runs"), "first_failure", "last_failure")


LOGIN_ATTACK_SUMMARY_SQL = """
WITH o AS (
  SELECT user_id, ts, coalesce(status = 'fail', false) AS f,
         lag(coalesce(status = 'fail', false), 1) OVER w AS f1, lag(coalesce(status = 'fail', false), 2) OVER w AS f2
  FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_id))
SELECT user_id, CAST(count(*) FILTER (WHERE f) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE f AND f1 AND f2) AS BIGINT) AS runs,
       min(ts) FILTER (WHERE f) AS first_failure, max(ts) FILTER (WHERE f) AS last_failure
FROM o GROUP BY user_id HAVING count(*) FILTER (WHERE f) > 0
"""


def login_breach_report(spark: SparkSession, base_dir: str, fails: int = 3) -> DataFrame:
    """Logins that succeeded straight after at least ``fails`` failures in a row: a guessed password.

    Each row has the success, the length of the unbroken run of failures
    before it, and the time of the run's first failure. A run is found by its
    first failure, carried forward with the number of failures before it.
    """
    logins = _logins(spark, base_dir).withColumn("_fail", F.coalesce(F.col("status") == FAIL, F.lit(False)))
    bucket = scan.order_buckets(logins, "ts")
    order = [F.col("ts"), F.col("login_id")]
    rows = scan.neighbors(logins, ["user_id"], order, ["_fail"], bucket, lags=1)
    rows = scan.running(rows, ["user_id"], order, [("_before", "count", F.when(F.col("_fail"), 1))], bucket, inclusive=False)
    first = F.col("_fail") & ~F.coalesce(F.col("lag1__fail"), F.lit(False))
    rows = rows.withColumn("_first", F.when(first, F.struct("ts", "login_id", "_before")))
    rows = scan.running(rows, ["user_id"], order, [("_run", "max", F.col("_first"))], bucket)
    length = F.col("_before") - F.col("_run._before")
    return rows.where((F.col("status") == "success") & F.col("lag1__fail") & (length >= fails)).select(
        "user_id", "login_id", length.alias("fails"), F.col("_run.ts").alias("first_fail_ts"), F.col("ts").alias("breach_ts"))


LOGIN_BREACH_REPORT_SQL = """
WITH o AS (
  SELECT user_id, login_id, status, ts,
         count(*) FILTER (WHERE status IS DISTINCT FROM 'fail') OVER (
           PARTITION BY user_id ORDER BY ts, login_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
  FROM login_events),
f AS (SELECT user_id, run, count(*) AS fails, min(ts) AS first_fail_ts FROM o WHERE status = 'fail' GROUP BY ALL)
SELECT user_id, login_id, fails, first_fail_ts, ts AS breach_ts
FROM o JOIN f USING (user_id, run) WHERE status = 'success' AND fails >= 3
"""
