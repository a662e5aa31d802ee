"""Late-data jobs over the click stream: watermark audits, side outputs and late-tolerant windows.

All of them replay the stream in arrival order (``click_id``), so a batch
rerun gives exactly the watermark each row met when it arrived; see
:mod:`tidemark.operators.lateness`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import diff_millis, floor_to
from tidemark.operators import lateness
from tidemark.session import output_dir
from tidemark.sources.tables import read_table


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_events")


def watermark_trace(spark: SparkSession, base_dir: str, delay: str = "5 seconds") -> DataFrame:
    """Each click with the watermark it met on arrival and how far behind it was."""
    clicks = _clicks(spark, base_dir).select("click_id", "ts")
    return lateness.watermark_trace(clicks, "ts", "click_id", delay) \
        .select("click_id", "ts", "watermark", "lateness_ms")


WATERMARK_TRACE_SQL = """
WITH m AS (SELECT click_id, ts, max(ts) OVER (ORDER BY click_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM click_events)
SELECT click_id, ts, make_timestamp(epoch_us(m) - 5001000) AS watermark,
       CAST(CASE WHEN epoch_us(ts) < epoch_us(m) - 5001000
                 THEN floor((epoch_us(m) - 5001000 - epoch_us(ts)) / 1000) ELSE 0 END AS BIGINT) AS lateness_ms
FROM m
"""


def late_rows_side_output(spark: SparkSession, base_dir: str, delay: str = "0 seconds",
                          out_dir: str | None = None) -> DataFrame:
    """Route each click to the main output or the late side output; returns both, tagged by route.

    Writes one pass partitioned by route: ``<out>/routed/route=main`` and
    ``<out>/routed/route=late`` are the two outputs.
    """
    out = out_dir or output_dir(spark, "late_rows_side_output")
    labelled = lateness.label_late(_clicks(spark, base_dir), "ts", "click_id", delay).drop("max_before")
    labelled = labelled.withColumn("route", F.when(F.col("is_late"), "late").otherwise("main")).drop("is_late")
    labelled.write.partitionBy("route").parquet(f"{out}/routed")
    return spark.read.parquet(f"{out}/routed").select("click_id", "ts", F.col("route").cast("string"))


LATE_ROWS_SIDE_OUTPUT_SQL = """
WITH m AS (SELECT click_id, ts, max(ts) OVER (ORDER BY click_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM click_events)
SELECT click_id, ts, CASE WHEN epoch_us(ts) < epoch_us(m) - 1000 THEN 'late' ELSE 'main' END AS route FROM m
"""


def window_late_rows(spark: SparkSession, base_dir: str, size: str = "5 seconds",
                     out_dir: str | None = None) -> DataFrame:
    """Per-URL tumbling counts that accept rows of open windows; rows of closed windows go to a side output.

    Writes the diverted rows (``click_id``, ``url``, ``ts``) to ``<out>/diverted``.
    """
    out = out_dir or output_dir(spark, "window_late_rows")
    clicks = _clicks(spark, base_dir).select("click_id", "url", "ts")
    counts, diverted = lateness.window_late_rows(clicks, ["url"], "ts", "click_id", size,
                                                 counted=F.col("url").isNotNull())
    diverted.select("click_id", "url", "ts").write.parquet(f"{out}/diverted")
    return counts


WINDOW_LATE_ROWS_SQL = """
WITH m AS (SELECT click_id, url, ts, max(ts) OVER (ORDER BY click_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM click_events),
a AS (SELECT url, floor(epoch_us(ts) / 5000000)::BIGINT AS w FROM m
      WHERE url IS NOT NULL AND NOT coalesce((floor(epoch_us(ts) / 5000000)::BIGINT + 1) * 5000000 <= epoch_us(m), false))
SELECT url, make_timestamp(w * 5000000) AS window_start, make_timestamp((w + 1) * 5000000) AS window_end,
       CAST(count(*) AS BIGINT) AS cnt
FROM a GROUP BY url, w
"""


def allowed_lateness_counts(spark: SparkSession, base_dir: str, size: str = "5 seconds",
                            allowed: str = "5 seconds", out_dir: str | None = None) -> DataFrame:
    """Per-URL tumbling windows with allowed lateness: on-time firing, one re-firing per late row.

    Rows later than the allowed lateness are written to ``<out>/diverted``. Clicks without a url are not
    counted, but tell the time like any other.
    """
    out = out_dir or output_dir(spark, "allowed_lateness_counts")
    clicks = _clicks(spark, base_dir).select("click_id", "url", "ts")
    firings, diverted = lateness.allowed_lateness(clicks, ["url"], "ts", "click_id", size, allowed, F.col("url").isNotNull())
    diverted.select("click_id", "url", "ts").write.parquet(f"{out}/diverted")
    return firings


def late_rows_hourly_audit(spark: SparkSession, base_dir: str, size: str = "1 hour") -> DataFrame:
    """Per event-time hour: clicks, how many arrived behind the watermark and the worst lateness."""
    labelled = lateness.label_late(_clicks(spark, base_dir).select("click_id", "ts"), "ts", "click_id", 0)
    behind = F.when(F.col("is_late"), diff_millis(F.col("max_before"), F.col("ts")))
    return (labelled.groupBy(floor_to(F.col("ts"), size).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.count(F.when(F.col("is_late"), 1)).alias("late_rows"),
                 F.max(behind).cast("long").alias("max_lateness_ms")))


LATE_ROWS_HOURLY_AUDIT_SQL = """
WITH m AS (SELECT click_id, ts, max(ts) OVER (ORDER BY click_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM click_events),
l AS (SELECT ts, m, coalesce(epoch_us(ts) < epoch_us(m) - 1000, false) AS late FROM m)
SELECT make_timestamp(floor(epoch_us(ts) / 3600000000)::BIGINT * 3600000000) AS hour_start,
       CAST(count(*) AS BIGINT) AS clicks, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       CAST(max(floor((epoch_us(m) - epoch_us(ts)) / 1000)) FILTER (WHERE late) AS BIGINT) AS max_lateness_ms
FROM l GROUP BY 1
"""
