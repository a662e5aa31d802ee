"""Mixing sources to target weights, in blocks of a fixed number of words.

The words of each source are laid end to end and cut into blocks. Every output shard draws how many of
its slots go to each source; a source's slots are numbered through, and a pseudorandom permutation of
its block numbers turns a slot into a block, a new one for every pass over the source. Blocks then join
the slots by number. No random state is kept, so reruns give the same mix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.corpus import landed, read_corpus, small_batches

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, max_repeats: float) -> list[float]:
    """Words wanted of each source: ``share`` of all words split by weight.

    A target stops at ``max_repeats`` times its source's size; what is left over goes to the others by
    weight, until none is above.
    """
    targets, rest = [0.0] * len(sizes), share * sum(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size]
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if rest * weights[i] / total > max_repeats * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else rest * weights[i] / total
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


def drawn_slots(slots: np.ndarray, wanted: int, rng: np.random.Generator) -> np.ndarray:
    """``wanted`` of the slots that the sources have, as a multinomial draw that never exceeds a source."""
    drawn = np.zeros_like(slots)
    while (missing := wanted - drawn.sum()) > 0:
        rest = slots - drawn
        drawn += np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
    return drawn


def shard_slots_of(shard: int, shards: int, slots: np.ndarray, shard_slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A shard's first slot and number of slots per source.

    The shards are the leaves of a binary tree. Each node deals its slots to its two halves with a draw of its
    own seed, so a task finds its shard's numbers with one draw per level, and all shards together use every slot once.
    """
    low, high, first = 0, shards, np.zeros_like(slots)
    while high - low > 1:
        middle = (low + high) // 2
        left = drawn_slots(slots, (middle - low) * shard_slots, np.random.default_rng([seed, low, high]))
        if shard < middle:
            slots, high = left, middle
        else:
            slots, first, low = slots - left, first + left, middle
    return first, slots


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Each index below ``size`` through a pseudorandom permutation of 0..size-1 that ``seed`` picks.

    A four-round Feistel network permutes the next power of four; results beyond ``size`` go through again.
    """
    half = np.array([(max(int(n) - 1, 1).bit_length() + 1) // 2 for n in np.unique(size)], np.uint64)[
        np.searchsorted(np.unique(size), size)]
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo, limit = index.astype(np.uint64), np.arange(len(index)), size.astype(np.uint64)
    while len(todo):
        high, low = out[todo] >> half[todo], out[todo] & mask[todo]
        for step in range(1, 5):
            mixed = (low + seed[todo].astype(np.uint64) * np.uint64(4) + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            high, low = low, high ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = (high << half[todo]) | low
        todo = todo[out[todo] >= limit[todo]]
    return out.astype(np.int64)


class Mix:
    """A mix of ``docs``: its sources, document places and slots, each a DataFrame.

    ``weights`` are dealt to the sources in code-point order, a null source last, and repeat when there
    are more sources. The sources' names and figures must fit the Spark driver.
    Null texts and texts without words have size 0 and are never taken. Rows that repeat source, id and
    text count separately. An empty table gives an empty mix.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
                 id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_words: int = 128,
                 shard_slots: int = 1 << 16, seed: int = 1):
        self.spark, self.docs, self.text_col, self.block_words = docs.sparkSession, docs, text_col, block_words
        self.key = F.struct(F.col(source_col).cast("string").alias("source"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
        self.rows = landed(docs.select(self.key.alias("doc"), word_count(F.col(text_col)).alias("size"))
                           .groupBy("doc").agg(F.count("*").alias("copies"), F.max("size").alias("size")))
        found = self.rows.groupBy("doc.source").agg(F.sum(F.col("size") * F.col("copies"))).collect()
        found.sort(key=lambda r: (r[0] is None, r[0] or ""))
        names, sizes = [r[0] for r in found], [r[1] for r in found]
        targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share, max_repeats)
        blocks = [-(-size // block_words) for size in sizes]
        self.blocks = np.array(blocks, np.int64)
        slots = np.array([round(t * b / s) if s else 0 for t, b, s in zip(targets, blocks, sizes)], np.int64)
        # from Arrow, as Spark would start further Python workers to read a list
        self.sources = self.spark.createDataFrame(pa.table({
            "source_no": pa.array(range(len(names)), pa.int32()), "source": pa.array(names, pa.string()), "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(targets, pa.float64()), "blocks": pa.array(blocks, pa.int64())}))
        self.wanted, self.shard_slots, self.seed = slots, shard_slots, seed

    def slots(self) -> DataFrame:
        """``shard``, ``source_no``, ``block`` and ``pass`` (how often the source had been used up before) of every slot."""
        wanted, blocks, shard_slots, seed = self.wanted, self.blocks, self.shard_slots, self.seed
        shards = -(-int(wanted.sum()) // shard_slots)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.column("id").to_pylist():
                    first, n = shard_slots_of(shard, shards, wanted, shard_slots, seed)
                    source = np.repeat(np.arange(len(n)), n)
                    slot = np.arange(len(source)) + np.repeat(first - np.cumsum(n) + n, n)
                    passes, index = np.divmod(slot, blocks[source])
                    block = permuted(index, blocks[source], source * 1_000_003 + passes)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(source), shard), pa.int32()), pa.array(source, pa.int32()),
                                                      pa.array(block), pa.array(passes)], ["shard", "source_no", "block", "pass"])

        return self.spark.range(0, shards, 1, min(max(shards, 1), 10_000)).mapInArrow(
            deal, "shard int, source_no int, block long, pass long")

    def places(self) -> DataFrame:
        """Every document row with its source's figures and ``start``, the words of the source before it.

        The order in a source is pseudorandom. Running sums go over buckets of a few thousand documents,
        then over the buckets' totals, so a large source is never in one task.
        """
        buckets = self.rows.count() // 4096 + 1
        order = F.xxhash64("doc.id", "doc.text_hash")
        rows = (self.rows.join(self.sources, F.col("doc.source").eqNullSafe(F.col("source")))
                .withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(buckets)))
                .withColumn("words", F.col("size") * F.col("copies")))
        totals = rows.groupBy("source_no", "bucket").agg(F.sum("words").alias("in_bucket"))
        before = F.sum("in_bucket").over(Window.partitionBy("source_no").orderBy("bucket")) - F.col("in_bucket")
        in_bucket = Window.partitionBy("source_no", "bucket").orderBy("order", "doc").rowsBetween(Window.unboundedPreceding, 0)
        placed = (rows.withColumn("start", F.sum("words").over(in_bucket) - F.col("words"))
                  .join(totals.select("source_no", "bucket", before.alias("before")), ["source_no", "bucket"]))
        return placed.select("doc", "source_no", "source_size", "target", "size",
                             F.explode(F.sequence(F.lit(0), F.col("copies").cast("int") - 1)).alias("copy"),
                             (F.col("start") + F.col("before")).alias("start")).withColumn(
            "start", F.col("start") + F.col("copy") * F.col("size"))

    def pieces(self) -> DataFrame:
        """What each slot takes: ``shard``, ``pass``, ``doc``, ``copy`` and the document's words ``low`` to ``high``."""
        first, last = F.expr(f"start div {self.block_words}"), F.expr(f"(start + size - 1) div {self.block_words}")
        blocks = self.places().filter("size > 0").select("*", F.explode(F.sequence(first, last)).alias("block"))
        begin = F.col("block") * self.block_words - F.col("start")
        slots = self.slots().hint("merge")  # grows with the corpus, which the planner cannot see from the draws
        return blocks.join(slots, ["source_no", "block"]).select(
            "shard", "pass", "doc", "copy", F.greatest(begin, F.lit(0)).alias("low"),
            F.least(begin + self.block_words, "size").alias("high"))

    def documents(self) -> DataFrame:
        """The mixed corpus: for each pass, each run of a document's taken words as a row with the document's columns."""
        @F.pandas_udf("array<string>")
        def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
            return pd.Series([_cut_text(t, s) for t, s in zip(text, spans)])

        small_batches(self.spark)
        spans = self.pieces().groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("copy", "pass", "low", "high"))).alias("spans"))
        rows = self.docs.select(self.key.alias("doc"), F.struct("*").alias("row")).dropDuplicates(["doc"])
        text = F.col(f"row.`{self.text_col}`")
        return (rows.join(spans, "doc").select("row", F.explode(cut(text, "spans")).alias("cut"))
                .select(F.col("row").withField(f"`{self.text_col}`", F.col("cut")).alias("row")).select("row.*"))


def _cut_text(text: str, spans: Sequence[dict]) -> list[str]:
    """The parts of ``text`` for sorted word spans; touching spans of one pass make one part."""
    runs: list[list] = []
    for span in spans:
        if runs and runs[-1][0] == (span["copy"], span["pass"]) and runs[-1][2] == span["low"]:
            runs[-1][2] = span["high"]
        else:
            runs.append([(span["copy"], span["pass"]), span["low"], span["high"]])
    words = [m.span() for m in re.finditer(WORD, text)]
    return [text if (low, high) == (0, len(words)) else text[words[low][0]:words[high - 1][1]] for _, low, high in runs]


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    mix = Mix(read_corpus(spark, tables, "documents"))
    taken = mix.pieces().groupBy("doc", "copy").agg(F.sum(F.col("high") - F.col("low")).alias("taken"))
    return mix.places().join(taken, ["doc", "copy"], "left").select(
        F.col("doc.id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
