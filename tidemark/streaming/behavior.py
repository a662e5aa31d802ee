"""Streaming jobs over behaviour messages: hot items, unique visitors and exactly-once ingestion.

Messages come from a topic (Kafka, or a folder of files in Kafka's record
shape, see :mod:`tidemark.sources.topic`). A message is identified by its
partition and offset. Counting jobs drop replays with
``dropDuplicatesWithinWatermark`` on event time (a replay the watermark has
passed is late and dropped anyway); landing jobs check each batch against
the offsets already landed. Every query checkpoints below ``checkpoint_dir`` and can be
stopped and restarted at any point without losing or repeating output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timeexpr import plus
from tidemark.plans.behavior import PAGE_VIEW
from tidemark.sources import lines as line_io
from tidemark.sources import topic
from tidemark.sources.tables import read_if_written, stream_table
from tidemark.streaming import sinks

MESSAGE_ID = ["topic_partition", "topic_offset"]
KEEP = ("topic_partition", "topic_offset", "record_ts")


def _messages(spark: SparkSession, source: str, servers: str | None, topic_name: str | None,
              max_files_per_trigger: int | None) -> DataFrame:
    return topic.read_topic(spark, servers=servers, topic=topic_name, path=None if servers else source,
                            max_files_per_trigger=max_files_per_trigger)


def _quarantine(parsed: DataFrame, out: str, batch_id: int) -> None:
    """Land a micro-batch's unparsable messages in ``<out>/quarantine``, once per partition and offset."""
    sinks.append_new_messages(line_io.rejected_lines(parsed, keep=KEEP), f"{out}/quarantine", batch_id)


def hot_items_topic(spark: SparkSession, source: str, out: str, checkpoint: str, servers: str | None = None,
                    topic_name: str | None = None, trigger: str = "available_now",
                    max_files_per_trigger: int | None = None, size: str = "1 hour", slide: str = "5 minutes",
                    n: int = 3, timeout_s: float | None = None) -> DataFrame:
    """Append the top ``n`` viewed items of each sliding window once the watermark closes it.

    Event time is the line's ts with no out-of-orderness allowance. Views
    are counted per slide-long slice first and the closed slices summed into
    the sliding windows. Each closed window's counts arrive whole in one
    micro-batch (append mode),
    where they are ranked and written to ``<out>/ranking``; unparsable
    messages go to ``<out>/quarantine``. Returns the ranking written so far.
    """
    raw = _messages(spark, source, servers, topic_name, max_files_per_trigger)
    parsed = line_io.parse_behavior(raw, keep=KEEP)
    views = (line_io.behavior_rows(parsed, keep=KEEP).where(F.col("behavior") == PAGE_VIEW)
             .withWatermark("ts", "0 seconds").dropDuplicatesWithinWatermark(MESSAGE_ID))
    # Two chained window aggregations: views per (slide-long slice, item), then slice counts summed
    # into the sliding windows, so each view is counted once and only slice counts fan out.
    slices = views.groupBy(F.window("ts", slide).alias("s"), "item_id").agg(F.count(F.lit(1)).alias("c"))
    counts = slices.groupBy(F.window(F.window_time("s"), size, slide).alias("w"), "item_id") \
        .agg(F.sum("c").alias("cnt"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("w").orderBy(F.col("cnt").desc(), F.col("item_id").asc())
        ranked = batch.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
        sinks.write_batch(ranked.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                        "rank", "item_id", "cnt"), f"{out}/ranking", batch_id)

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/ranking") \
        .foreachBatch(rank)
    rejected = parsed.where(~F.col("r.valid")).writeStream.option("checkpointLocation", f"{checkpoint}/quarantine") \
        .foreachBatch(sinks.computed_once(lambda batch, batch_id: _quarantine(batch, out, batch_id)))
    sinks.run([sinks.with_trigger(w, trigger).start() for w in (writer, rejected)], timeout_s)
    return sinks.read_batches(spark, f"{out}/ranking", RANKING_SCHEMA).drop("batch_id")


RANKING_SCHEMA = "window_start timestamp, window_end timestamp, rank int, item_id string, cnt bigint"


def live_hot_items_topic(spark: SparkSession, source: str, out: str, checkpoint: str, servers: str | None = None,
                         topic_name: str | None = None, trigger: str = "available_now",
                         max_files_per_trigger: int | None = None, size: str = "1 hour", slide: str = "5 minutes",
                         n: int = 3, timeout_s: float | None = None) -> DataFrame:
    """Keep each sliding window's current top ``n`` items (all behaviours) as an upserted table.

    Counts run in update mode. As counts only grow, a window's new ranking
    follows from its last one and the counts that changed, so each micro-batch
    carries no more than the rankings of windows that may still change. New
    rankings are appended to ``<out>/ranking``; the current one of a window is
    its latest version, and windows with fewer than ``n`` items get none.
    Returns the current ranking.
    """
    raw = _messages(spark, source, servers, topic_name, max_files_per_trigger)
    rows = (line_io.behavior_rows(line_io.parse_behavior(raw, keep=KEEP), keep=KEEP)
            .withWatermark("ts", "0 seconds").dropDuplicatesWithinWatermark(MESSAGE_ID))
    counts = rows.groupBy(F.window("ts", size, slide).alias("w"), "item_id").agg(F.count(F.lit(1)).alias("cnt"))
    columns = ["window_start", "item_id", "cnt"]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        known = sinks.carried(spark, f"{out}/_open", batch_id, "window_start timestamp, item_id string, cnt bigint")
        newest = sinks.largest(known, "window_start")
        changed = batch.select(F.col("w.start").alias("window_start"), "item_id", "cnt", F.lit(1).alias("_new"))
        merged = known.withColumn("_new", F.lit(0)).unionByName(changed).groupBy("window_start", "item_id") \
            .agg(F.max("cnt").alias("cnt"), F.max("_new").alias("_new"))
        w = Window.partitionBy("window_start")
        ranked = merged.withColumn("rank", F.row_number().over(w.orderBy(F.col("cnt").desc(), "item_id")).cast("int")) \
            .where(F.col("rank") <= n).persist()
        try:
            shown = ranked.withColumn("_items", F.count(F.lit(1)).over(w)).withColumn("_new", F.max("_new").over(w)) \
                .where((F.col("_items") == n) & (F.col("_new") == 1))
            sinks.write_batch(shown.select("window_start", plus(F.col("window_start"), size).alias("window_end"), "rank",
                                           "item_id", "cnt"), f"{out}/ranking", batch_id)
            # The watermark has passed the start of the newest window seen before this batch:
            # windows that ended by then take no more rows.
            still_open = F.lit(True) if newest is None else F.unix_micros(plus(F.col("window_start"), size)) > F.lit(newest)
            sinks.write_batch(ranked.where(still_open).select(*columns), f"{out}/_open", batch_id)
        finally:
            ranked.unpersist()

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/live") \
        .foreachBatch(sinks.computed_once(upsert))
    sinks.run([sinks.with_trigger(writer, trigger).start()], timeout_s)
    return current_ranking(spark, out)


def current_ranking(spark: SparkSession, out: str) -> DataFrame:
    """The latest ranking version of every window written by :func:`live_hot_items_topic`."""
    versions = sinks.read_batches(spark, f"{out}/ranking", RANKING_SCHEMA)
    last = versions.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(last, ["window_start", "batch_id"]).drop("batch_id")


def _views_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """Page views of behaviour rows arriving as table files, with a zero-delay watermark on ts."""
    stream = stream_table(spark, source, "user_behavior", max_files_per_trigger)
    return (stream.where((F.col("behavior") == PAGE_VIEW) & F.col("ts").isNotNull())
            .select("user_id", F.timestamp_seconds("ts").alias("event_time"))
            .withWatermark("event_time", "0 seconds"))


UV_SCHEMA = "window_start timestamp, window_end timestamp, uv bigint"


def unique_visitors_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           trigger: str = "available_now", max_files_per_trigger: int | None = None,
                           size: str = "1 hour", timeout_s: float | None = None) -> DataFrame:
    """Exact distinct page-viewing users per hour, appended once the watermark closes the hour.

    Two chained stateful aggregations: one row per (hour, user), then a
    count per hour, so no set of users is ever held as one value.
    """
    views = _views_stream(spark, source, max_files_per_trigger)
    per_user = views.groupBy(F.window("event_time", size).alias("w"), "user_id").count()
    per_hour = per_user.groupBy(F.window(F.window_time("w"), size).alias("w")).agg(F.count(F.lit(1)).alias("uv"))
    result = per_hour.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv")
    writer = result.writeStream.format("parquet").option("path", f"{out}/hours") \
        .option("checkpointLocation", f"{checkpoint}/hours").outputMode("append")
    sinks.run([sinks.with_trigger(writer, trigger).start()], timeout_s)
    return spark.read.schema(UV_SCHEMA).parquet(f"{out}/hours")


def approx_unique_visitors_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                                  trigger: str = "available_now", max_files_per_trigger: int | None = None,
                                  size: str = "1 hour", rsd: float = 0.01,
                                  timeout_s: float | None = None) -> DataFrame:
    """Approximate distinct page-viewing users per closed hour from HyperLogLog++ state."""
    views = _views_stream(spark, source, max_files_per_trigger)
    per_hour = views.groupBy(F.window("event_time", size).alias("w")) \
        .agg(F.approx_count_distinct("user_id", rsd).alias("uv_approx"))
    result = per_hour.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                             "uv_approx")
    writer = result.writeStream.format("parquet").option("path", f"{out}/hours") \
        .option("checkpointLocation", f"{checkpoint}/hours").outputMode("append")
    sinks.run([sinks.with_trigger(writer, trigger).start()], timeout_s)
    return spark.read.schema("window_start timestamp, window_end timestamp, uv_approx bigint") \
        .parquet(f"{out}/hours")


INGEST_SCHEMA = ("topic_partition int, topic_offset bigint, record_ts timestamp, user_id string, item_id string, "
                 "category_id string, behavior string, ts timestamp")


def behavior_ingest_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           servers: str | None = None, topic_name: str | None = None,
                           trigger: str = "available_now", max_files_per_trigger: int | None = None,
                           timeout_s: float | None = None) -> DataFrame:
    """Land topic messages as typed behaviour rows, once per partition and offset; quarantine the rest.

    Each micro-batch is read and parsed once for both outputs. It appends only messages whose (partition, offset) has
    not landed before (:func:`tidemark.streaming.sinks.append_new_messages`),
    so replays are dropped exactly, in whatever order they come, and no
    state grows with the topic. Event times are not watermarked: late events
    are kept. With the checkpoint, a restart resumes without loss or repeats.
    """
    raw = _messages(spark, source, servers, topic_name, max_files_per_trigger)
    parsed = line_io.parse_behavior(raw, keep=KEEP)
    # Only rejected lines are landed as text, so the text of the others is not held with the batch.
    parsed = parsed.withColumn("line", F.when(~F.col("r.valid"), F.col("line")))

    def land(batch: DataFrame, batch_id: int) -> None:
        sinks.append_new_messages(line_io.behavior_rows(batch, keep=KEEP), f"{out}/behavior", batch_id)
        _quarantine(batch, out, batch_id)

    writer = parsed.writeStream.option("checkpointLocation", f"{checkpoint}/behavior") \
        .foreachBatch(sinks.computed_once(land))
    sinks.run([sinks.with_trigger(writer, trigger).start()], timeout_s)
    landed = read_if_written(spark, f"{out}/behavior", f"{INGEST_SCHEMA}, offset_block bigint, batch_id bigint")
    return landed.select(*[c.split()[0] for c in INGEST_SCHEMA.split(", ")])
