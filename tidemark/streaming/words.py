"""Streaming word count over lines arriving in a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import aggregates
from tidemark.sources import lines as line_io
from tidemark.streaming import sinks

COUNT_SCHEMA = "word string, cnt bigint"


def word_count_stream(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: str = "available_now",
                      max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Running count per word; each micro-batch appends the words whose count changed.

    Counts are kept in the query's state (update mode) and every change is
    written to ``<out>/updates`` under its batch id; the current count of a
    word is its latest update. A restart resumes from the checkpoint and
    never counts a line twice.
    """
    lines = line_io.stream_lines(spark, source, fmt="text", max_files_per_trigger=max_files_per_trigger,
                                 lineSep="\n")
    counts = aggregates.word_count(lines, "value")

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.select("word", "cnt"), f"{out}/updates", batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/words") \
        .foreachBatch(publish)
    sinks.run([sinks.with_trigger(writer, trigger).start()], timeout_s)
    return current_counts(spark, out)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every word written by :func:`word_count_stream`."""
    return sinks.latest_per_key(sinks.read_batches(spark, f"{out}/updates", COUNT_SCHEMA), ["word"])


