"""Line-oriented inputs: text files, line tables and behaviour-log ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.behavior import parse_behavior_line, reject_reason
from tidemark.sources.tables import read_if_written

LINE_SCHEMA = "value string"


def read_lines(spark: SparkSession, path: str, fmt: str = "text", column: str = "value",
               line_sep: str = "\n") -> DataFrame:
    """One row per line, as a single ``value string`` column.

    ``fmt='text'`` reads text files (the schema is fixed by the text source)
    split on ``line_sep`` only, so a carriage return stays part of its line;
    any other format reads a table whose ``column`` holds one line per row.
    """
    if fmt == "text":
        return spark.read.option("lineSep", line_sep).text(path)
    return spark.read.schema(f"{column} string").format(fmt).load(path).select(F.col(column).alias("value"))


def stream_lines(spark: SparkSession, path: str, fmt: str = "text", max_files_per_trigger: int | None = None,
                 **options: str) -> DataFrame:
    """Lines arriving in a watched folder, as a stream with one ``value`` column.

    Other line sources (for example ``fmt='socket'`` with host and port
    options) pass through as a format and options.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "socket":
        reader = reader.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path) if fmt != "socket" else reader.load()


def parse_behavior(lines: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines with the parsed struct ``r`` (see :func:`parse_behavior_line`) next to them."""
    return lines.select(*keep, F.col(column).alias("line"), parse_behavior_line(F.col(column)).alias("r"))


def behavior_rows(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid parsed lines as the typed behaviour table."""
    return parsed.where(F.col("r.valid")).select(
        *keep, "r.user_id", "r.item_id", "r.category_id", "r.behavior", "r.ts")


def rejected_lines(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that do not parse, with their text and the reason."""
    return parsed.where(~F.col("r.valid")).select(*keep, "line", reject_reason(F.col("line")).alias("reason"))


def ingest_key_time(lines: DataFrame, column: str = "value") -> DataFrame:
    """``"key seconds"`` lines to ``(key, ts)``; lines that do not parse give a null ``ts``."""
    parts = F.split(F.col(column), " ", -1)
    return lines.select(F.get(parts, 0).alias("key"),
                        F.timestamp_seconds(F.get(parts, 1).try_cast("long")).alias("ts"))


TYPED_BEHAVIOR_SCHEMA = ("user_id string, item_id string, category_id string, behavior string, ts timestamp, "
                         "line string, reason string, status string")


def land_behavior(lines: DataFrame, path: str, column: str = "value") -> tuple[str, str]:
    """Parse lines once and write typed rows and rejected lines in one pass.

    The output is partitioned by ``status``: ``<path>/status=ok`` holds the
    typed behaviour rows, ``<path>/status=rejected`` the quarantined lines
    with their text and reason. Returns the two folders. Later steps read
    the typed columns they need instead of parsing the raw text again.
    """
    parsed = parse_behavior(lines, column)
    ok = F.col("r.valid")
    staged = parsed.select(
        *[F.col(f"r.{c}").alias(c) for c in ("user_id", "item_id", "category_id", "behavior", "ts")],
        F.when(~ok, F.col("line")).alias("line"), F.when(~ok, reject_reason(F.col("line"))).alias("reason"),
        F.when(ok, "ok").otherwise("rejected").alias("status"))
    staged.write.partitionBy("status").parquet(path)
    return f"{path}/status=ok", f"{path}/status=rejected"


def read_landed(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    """Read one status folder written by :func:`land_behavior` (empty when it has no rows)."""
    schema = ", ".join(f for f in TYPED_BEHAVIOR_SCHEMA.split(", ") if f.split()[0] != "status")
    return read_if_written(spark, folder, schema).select(*columns)
