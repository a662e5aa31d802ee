"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits, split into blocks. Two fingerprints that differ in at most ``distance``
bits agree on all but ``distance`` blocks, so each fingerprint is filed under every choice of the
remaining blocks and compared only inside those buckets, where the Hamming distance is verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.corpus import landed, read_corpus, small_batches

HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text: a bit is set when it is set in over half of the shingle hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; shingles are joined by one
    space and repeats count. A text with fewer words is one shingle; a text without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 8192):
        cut = slice(at, at + 8192)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts[cut], ends[cut])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id``, ``text_hash`` (tells apart documents that share an id) and ``fingerprint`` (as signed long)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), pa.array(prints.view(np.int64))],
                                             ["id", "text_hash", "fingerprint"])

    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, text_hash long, fingerprint long")


def block_masks(distance: int, rows: int) -> list[int]:
    """Bit masks, one for each choice of blocks on which two close fingerprints may be required to agree.

    The number of blocks grows with the logarithm of the rows, so that buckets stay small on average
    at any size; every number of blocks finds every close pair.
    """
    blocks = distance + 2
    while 64 * (blocks - distance) // blocks < math.log2(max(rows, 2)) + 2 and blocks < 3 * distance + 3:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(parts, blocks - distance)]


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever pairs within ``distance`` connect: fewer than the values, never all pairs."""
    links, left, open_ends = [], values, []
    while left.size:
        if not open_ends:
            open_ends, left = [left[0]], left[1:]
            continue
        x = open_ends.pop()
        near = np.bitwise_count(left ^ x) <= distance
        if near.any():
            links += [(int(x), int(y)) for y in left[near]]
            open_ends.extend(left[near])
            left = left[~near]
    return links


def close_links(distinct: DataFrame, distance: int, bucket_rows: int = 8192) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other, directly or in steps.

    A bucket with more than ``bucket_rows`` fingerprints is cut into chunks, and each pair of chunks is
    compared in a task of its own, so that no task holds more than two chunks.
    """
    masks = block_masks(distance, distinct.count())
    filed = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("key"))
    crowded = (filed.groupBy("key").count().filter(F.col("count") > bucket_rows)
               .select("key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    tiles = (filed.join(crowded, "key", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .select("fingerprint", "key.*", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
             .select("fingerprint", "part", "bits", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")))
    keys = ["part", "bits", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 5), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                kept = np.concatenate([kept, np.column_stack([np.asarray(c).astype(np.int64) for c in batch.columns])])
            if not len(kept):
                continue
            starts = np.flatnonzero(np.r_[True, (kept[1:, 1:] != kept[:-1, 1:]).any(axis=1)])
            ends = np.r_[starts[1:], len(kept)]
            if batch is not None:  # the last bucket may go on in the next batch
                starts, ends = starts[:-1], ends[:-1]
            values, sizes, links = kept[:, 0].astype(np.uint64), ends - starts, []
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
            links += zip(values[pairs].tolist(), values[pairs + 1].tolist())
            for a, b in zip(starts[sizes > 2], ends[sizes > 2]):
                links += spanning_links(values[a:b], distance)
            kept = kept[ends[-1] if len(ends) else 0:]
            found = np.array(links, np.uint64).reshape(-1, 2).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])

    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                distance: int = 4) -> DataFrame:
    """One row per document: ``id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``root``.

    ``component_id`` is the smallest id reachable over links of at most ``distance`` differing bits, the
    document's own included; it is null only where no document in reach has an id. ``root`` is the
    fingerprint that names the component. Null and empty texts have fingerprint zero and link like any other. An empty table gives an empty result.
    """
    prints = landed(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = landed(prints.groupBy("fingerprint").agg(F.min("id").alias("smallest")))
    roots = components(close_links(distinct.select("fingerprint"), distance))
    placed = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    component = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = placed.join(component, "root").select("fingerprint", "component_id", "root")
    return prints.join(groups, "fingerprint").select("id", "text_hash", "fingerprint", "component_id", "root")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                     distance: int = 4) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, as whole rows.

    Where several documents of a group share that id, the one with the smallest text hash stays; where no document
    of a group has an id, one of them stays all the same.
    """
    keepers = (near_copies(docs, id_col, text_col, shingle_words, distance).groupBy("root")
               .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("keeper"))
               .select(F.col("keeper.id").alias("keep_id"), F.col("keeper.text_hash").alias("keep_hash")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"))
    return (rows.join(keepers, F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("text_hash") == F.col("keep_hash")), "left_semi")
            .dropDuplicates(["id", "text_hash"]).select("row.*"))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = near_copies(read_corpus(spark, tables, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
