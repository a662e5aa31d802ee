"""Exact deduplication of documents with a two-pass Bloom filter.

The first pass hashes every text into a counting Bloom filter and keeps the positions that were hit
at least twice. The second pass tests each document against them: a document with a position hit only
once has no copy and passes straight through; only the others are shuffled and grouped by digest.
False positives cost a little extra shuffling and never change a result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import landed, read_corpus

#: Bits in one bitmap of Spark's bitmap functions; a document's positions all fall into one bitmap.
BLOCK_BITS = 32768
PROBES = 3

DOCUMENT_COPIES_SQL = f"""
WITH d AS (SELECT doc_id, sha256(translate(coalesce(text, ''), '{string.ascii_uppercase}',
                                           '{string.ascii_lowercase}')) AS h FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       row_number() OVER (PARTITION BY h ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, h AS text_sha256
FROM d WINDOW w AS (PARTITION BY h)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased, in lowercase hex; null counts as empty."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered, 256)


def _block(digest: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(blocks))


def _positions(digest: Column) -> Column:
    """The distinct bit positions of a digest inside its bitmap, from separate hex digits of the digest."""
    return F.array_distinct(F.array(*[
        F.conv(F.substring(digest, 1 + 4 * i, 4), 16, 10).cast("int") % BLOCK_BITS for i in range(PROBES)]))


def bloom_filter(digests: DataFrame, least: int, bits_per_row: int = 16, max_filter_bits: int = 1 << 28) -> tuple[DataFrame, int]:
    """First pass: per block, the bitmap of positions that at least ``least`` rows of ``digest`` (hex) hit, and the blocks.

    The filter grows with the rows up to ``max_filter_bits`` (32 MB by default), the proven bound of
    what the second pass broadcasts. Beyond it, more rows count as possibly repeated.
    """
    wanted = digests.count() * bits_per_row
    blocks = max(1, min(wanted, max_filter_bits) // BLOCK_BITS)
    hits = (digests.select(_block(F.col("digest"), blocks).alias("block"),
                           F.explode(_positions(F.col("digest"))).alias("bit"))
            .groupBy("block", "bit").count().filter(F.col("count") >= least))
    return hits.groupBy("block").agg(F.bitmap_construct_agg(F.col("bit")).alias("bitmap")), blocks


def flag_hits(rows: DataFrame, filter_blocks: DataFrame, blocks: int) -> DataFrame:
    """Second pass: adds ``hit``, true where the filter holds every position of the row's ``digest``."""
    tested = rows.withColumn("block", _block(F.col("digest"), blocks)).join(F.broadcast(filter_blocks), "block", "left")
    byte = lambda bit: F.conv(F.hex(F.substring(F.col("bitmap"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.forall(_positions(F.col("digest")), lambda bit: F.getbit(byte(bit), bit % 8) == 1)
    return tested.withColumn("hit", F.coalesce(hit, F.lit(False))).drop("block", "bitmap")


def copy_groups(digests: DataFrame) -> DataFrame:
    """Per distinct (digest, id): its rows ``n``, and the group's ``keep_id`` and ``group_size``.

    Both levels aggregate before they shuffle, so a text that fills a third of the corpus is one row
    per task by the time it moves; the groups land first so that the join may split a large one.
    """
    rows = digests.groupBy("digest", "id").agg(F.count("*").alias("n"))
    groups = landed(digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    return rows.join(groups, "digest")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **filter_size: int) -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal texts the row
    with the largest id stays; a null id loses to any other. Rows that repeat both id and text are told
    apart by number, and exactly one of them stays. An empty table gives an empty result.
    """
    digests = landed(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")))
    flagged = flag_hits(digests, *bloom_filter(digests, 2, **filter_size))
    single = flagged.filter(~F.col("hit")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    copied = (copy_groups(flagged.filter("hit"))
              .select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
              .select("id", "keep_id", "group_size",
                      (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "digest"))
    return single.unionByName(copied)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **filter_size: int) -> DataFrame:
    """The documents without their exact copies, whole rows; rules as in :func:`find_copies`."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    digests = landed(rows.select("id", "digest"))
    bloom = bloom_filter(digests, 2, **filter_size)
    keepers = (copy_groups(flag_hits(digests, *bloom).filter("hit"))
               .filter(F.col("id").eqNullSafe(F.col("keep_id")))
               .select(F.col("id").alias("keeper"), F.col("digest").alias("of")))
    flagged = flag_hits(rows, *bloom)
    copied = (flagged.filter("hit")
              .join(keepers, (F.col("digest") == F.col("of")) & F.col("id").eqNullSafe(F.col("keeper")), "left_semi")
              .dropDuplicates(["digest", "id"]))
    return flagged.filter(~F.col("hit")).select("row.*").unionByName(copied.select("row.*"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents of the corpus are exact copies, and which one of each group stays."""
    found = find_copies(read_corpus(spark, tables, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
