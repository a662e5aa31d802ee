"""Removal of passages that occur more than once anywhere in a corpus, by exact bytes.

Every start of a passage is assigned to the smallest hash (the anchor) among the short strings that the
passage holds, so equal passages have equal anchors at equal distance. Runs of starts with one anchor
form a cell, a piece of text a few hundred bytes long. Cells that occur twice as a whole are repeated
throughout. Different cells with a common anchor are lined up on it and compared column by column:
from the last column to the first, one symbol of each text is inserted, which keeps the texts sorted by
their suffixes (the Burrows-Wheeler order of that column) along with the common prefixes of neighbours.
A passage is repeated when its common prefix with a neighbour is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import landed, read_corpus
from tidemark.llm.exact_dedup import bloom_filter, flag_hits

#: Odd multiplier of the rolling hash and its inverse modulo 2**64; a random number for each byte value.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTES = np.random.default_rng(11).integers(0, 2**63, 256, np.uint64)
_STEP = 1 << 20


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of each string of ``gram`` bytes, for equal strings equal wherever they stand."""
    powers = np.multiply.accumulate(np.full(len(data), _BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers)])
    hashes = (sums[gram:] - sums[:-gram]) * np.multiply.accumulate(np.full(len(data) - gram + 1, _INVERSE))
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def leftmost_smallest(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``window`` hashes, the position of the smallest, by its upper half and then the leftmost."""
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // window) * window, np.uint64(2**64 - 1))
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, window)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(ranked) - window + 1
    return (np.minimum(onward[:count], upto[window - 1:window - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cells(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """The cells of ``texts`` (a, b: its name; text: binary): anchor ``key``, ``content`` hash, name, and where.

    ``start`` is the first of the cell's ``n`` starts of passages of ``length`` bytes, ``lead`` the bytes from it to the anchor.
    Long texts are cut in steps; where a step cuts a cell in two, the columns still find every match.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
            for at in range(offsets[0], offsets[-1] - length + 1, _STEP):
                part = data[at:min(at + _STEP + length - 1, offsets[-1])]
                hashes = gram_hashes(part, gram)
                anchors = leftmost_smallest(hashes, length - gram + 1)
                row = np.searchsorted(offsets, np.arange(at, at + len(anchors)), "right") - 1
                starts = np.flatnonzero(np.arange(at, at + len(anchors)) + length <= offsets[row + 1])
                if not len(starts):
                    continue
                new = np.r_[True, (np.diff(starts) > 1) | (np.diff(anchors[starts]) != 0)]
                first, n = starts[new], np.diff(np.r_[np.flatnonzero(new), len(starts)])
                view, anchor, row = memoryview(part), anchors[first], row[first]
                content = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first.tolist(), (first + n - 1 + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[anchor].view(np.int64)), pa.array(np.array(content, np.uint64).view(np.int64)),
                     batch.column("a").take(pa.array(row)), batch.column("b").take(pa.array(row)),
                     pa.array((first + at - offsets[row]).astype(np.int32)), pa.array(n.astype(np.int32)),
                     pa.array((anchor - first).astype(np.int32))], ["key", "content", "a", "b", "start", "n", "lead"])

    return texts.mapInArrow(run, "key long, content long, a long, b long, start int, n int, lead int")


def repeated_in_columns(texts: list[bytes], leads: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """For texts lined up on their anchors, which of each text's first ``counts`` starts begin a passage that another text has.

    Works on one column of symbols at a time, with the order of the suffixes and the common prefix of
    each with the one before it as the only state.
    """
    first = int(leads.max()) - leads
    last = first + np.fromiter(map(len, texts), np.int64, len(texts))
    columns = np.zeros((int(last.max()), len(texts)), np.uint8)
    for i, text in enumerate(texts):
        columns[first[i]:last[i], i] = np.frombuffer(text, np.uint8)
    repeated = np.zeros((len(texts), int(counts.max())), bool)
    order, common = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    for at in range(len(columns) - 1, -1, -1):
        inserted = (at >= first[order]) & (at < last[order])
        symbols = np.where(inserted, columns[at, order].astype(np.int16), -1)
        sort = np.argsort(symbols, kind="stable")
        bounds = np.flatnonzero(np.r_[True, np.diff(symbols[sort]) != 0])
        prefix = np.zeros(len(texts), np.int64)
        for lo, hi in zip(bounds, np.r_[bounds[1:], len(texts)]):
            if hi - lo > 1 and symbols[sort[lo]] >= 0:  # the smallest common prefix from one text to the next with this symbol
                places = sort[lo:hi]
                prefix[lo + 1:hi] = np.minimum.reduceat(common[:places[-1] + 1], places[:-1] + 1) + 1
        order, common = order[sort], prefix
        found = common >= length
        hits = order[found | np.r_[found[1:], False]]
        hits = hits[(at >= first[hits]) & (at < first[hits] + counts[hits])]
        repeated[hits, at - first[hits]] = True
    return repeated


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches sorted by ``key`` as tables of at least ``rows`` rows (but for the last) that split no key."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        kept.append(batch)
        if sum(b.num_rows for b in kept) >= rows:
            table = pa.Table.from_batches(kept)
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1], "left"))
            if cut:
                yield table.slice(0, cut)
                kept = table.slice(cut).to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def _compare(fragments: DataFrame, length: int) -> DataFrame:
    """Ranges [low, high) of repeated starts of ``fragments`` (key, content, lead, n, text) that share a key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, 1 << 14):
            if not table.num_rows:
                continue
            lead, n = (table.column(c).to_numpy().astype(np.int64) for c in ("lead", "n"))
            repeated = repeated_in_columns(table.column("text").to_pylist(), lead, n, length)
            edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, low), (_, high) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(table.column(c).to_numpy()[row]) for c in ("key", "content")), pa.array(low.astype(np.int32)),
                 pa.array(high.astype(np.int32))], ["key", "content", "low", "high"])

    return fragments.repartition("key").sortWithinPartitions("key").mapInArrow(run, "key long, content long, low int, high int")


def repeated_starts(texts: DataFrame, length: int, gram: int, crowd: int) -> DataFrame:
    """Ranges [low, high) of starts in ``texts`` (a, b, text) whose passage of ``length`` bytes occurs elsewhere too.

    Anchors that more than ``crowd`` different cells share would make one task too large. Their cells are
    cut again with longer anchors, which fewer of them share; an anchor as long as the passage has only
    one cell.
    """
    found = cells(texts, length, gram)
    contents = found.groupBy("key", "content").agg(F.count("*").alias("times"), F.min(F.struct("a", "b", "start", "n", "lead")).alias("of"))
    contents = landed(contents.join(contents.groupBy("key").agg(F.count("*").alias("cells")), "key")
                      .filter("times > 1 OR cells > 1").select("key", "content", "times", "cells", "of.*"))
    whole = contents.filter("times > 1").select("key", "content", F.lit(0).alias("low"), F.col("n").alias("high"))
    digest = F.md5(F.concat_ws(" ", "a", "b"))
    holders = bloom_filter(contents.filter("cells > 1").select("a", "b").distinct().select(digest.alias("digest")), 1)
    held = flag_hits(texts.withColumn("digest", digest), *holders).filter("hit")  # few texts hold the cells to compare
    fragments = contents.filter("cells > 1").join(held, ["a", "b"]).select(
        "key", "content", "cells", "n", "lead", F.expr(f"substring(text, start + 1, n + {length - 1})").alias("text"))
    ranges = whole.unionByName(_compare(fragments.filter(F.col("cells") <= crowd), length))
    if not contents.filter(F.col("cells") > crowd).isEmpty():
        crowded = fragments.filter(F.col("cells") > crowd).select(F.col("key").alias("a"), F.col("content").alias("b"), "text")
        ranges = ranges.unionByName(repeated_starts(crowded, length, (gram + length + 1) // 2, crowd).select(
            F.col("a").alias("key"), F.col("b").alias("content"), "low", "high"))
    return found.select("key", "content", "a", "b", "start").join(ranges, ["key", "content"]).select(
        "a", "b", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))


def _merged(starts: pd.Series) -> pd.Series:
    """Sorted ranges as maximal runs."""
    out = []
    for ranges in starts:
        runs: list[dict] = []
        for r in ranges if ranges is not None else ():
            if runs and r["low"] <= runs[-1]["high"]:
                runs[-1]["high"] = max(runs[-1]["high"], r["high"])
            else:
                runs.append({"low": r["low"], "high": r["high"]})
        out.append(runs)
    return pd.Series(out)


def _without(text: pd.Series, spans: pd.Series) -> pd.Series:
    """The bytes outside the spans, concatenated."""
    return pd.Series([b"".join(t[a:b] for a, b in zip([0, *(s["high"] for s in cut)], [*(s["low"] for s in cut), len(t)]))
                      for t, cut in zip(text, spans)], dtype=object)


def drop_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, gram: int = 100,
                  crowd: int = 50_000) -> DataFrame:
    """``id``, ``text`` (UTF-8 bytes), removed ``spans`` [low, high) and the ``kept`` bytes of every document.

    A byte is removed when a string of ``length`` bytes that covers it starts anywhere else as well, in the
    same document or another; overlaps count and no match crosses documents. Strings are judged on the
    input. Null counts as empty, and of repeated rows all copies lose the passage. An empty table gives
    an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("a"), F.xxhash64(text_col).alias("b"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    starts = repeated_starts(rows.filter(F.length("text") >= length).select("a", "b", "text"), length, gram, crowd)
    spans = starts.groupBy("a", "b").agg(F.sort_array(F.collect_list(
        F.struct("low", (F.col("high") + length - 1).alias("high")))).alias("ranges"))
    merged, without = F.pandas_udf(_merged, "array<struct<low:int,high:int>>"), F.pandas_udf(_without, "binary")
    cut = rows.join(spans, ["a", "b"], "left").select("id", "text", merged("ranges").alias("spans"))
    return cut.withColumn("kept", without("text", "spans"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that the corpus holds more than once."""
    cut = drop_repeated(read_corpus(spark, tables, "documents"))
    size = F.length("text").cast("long")
    return cut.select(F.col("id").alias("doc_id"), size.alias("n_bytes"), (size - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
