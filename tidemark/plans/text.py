"""Text jobs: tokens and word counts over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates
from tidemark.sources import lines as line_io
from tidemark.sources.tables import read_table


def count_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each token split on the single space (case and Unicode form kept)."""
    return aggregates.word_count(lines, column).select("word", "cnt")


def word_count_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count over the shop's text lines."""
    return count_words(read_table(spark, base_dir, "word_lines").select(F.col("line").alias("value")))


def word_count_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Word count over text files, read one line per row with a fixed schema."""
    return count_words(line_io.read_lines(spark, path, fmt="text"))


WORD_COUNT_FILE_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM word_lines WHERE line IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per non-empty space-separated token with its position in the line."""
    lines = read_table(spark, base_dir, "word_lines")
    return aggregates.tokens(lines, "line", keep=["line_id"], position="pos").select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word")


WORD_TOKENS_SQL = """
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT line_id, list_filter(string_split(line, ' '), lambda x: x <> '') AS t FROM word_lines WHERE line IS NOT NULL)
"""
