"""Sliding counts and rankings on tables much larger than one task's share."""

import random
import re

from pyspark.sql import functions as F

from tidemark.operators import windows


def test_sliding_counts_take_more_tasks_for_more_rows(spark):
    df = spark.range(5_000_000).select((F.col("id") % 100).alias("k"), F.timestamp_seconds(F.col("id") % 600).alias("ts"))
    plan = windows.sliding_count(df, ["k"], "ts", "10 seconds", "5 seconds")._jdf.queryExecution().toString()
    assert re.search(r"hashpartitioning\(k#\d+L?, 20\)", plan)
