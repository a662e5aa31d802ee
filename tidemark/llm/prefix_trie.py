"""The trie of conversation openings, as a burst trie.

Conversations are kept as sequences of turn ids in containers, one under each head of the trie. A
container with too many sequences bursts: its head becomes a node, and the sequences move on to new
containers by their next turn id. The containers that remain are sorted, and one sweep over each, with
the open path on a stack, gives all nodes below its head.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import landed
from tidemark.operators.timers import arrow_rows

#: Conversation ids are joined to text in ranges of so many before they are hashed.
ID_RANGE = 4096

_NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string")
_NODE_ARROW = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                         ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                         ("ends_sha256", pa.string()), ("path", pa.list_(pa.int64()))])
_ENDS_ARROW = pa.schema([("first", pa.int64()), ("ends", pa.string())])


def turn_sequences(turns: DataFrame, conv_ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id`` and ``turns``, an array of (turn, digest, chars) in order, for every conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct(F.col(turn_col).alias("turn"), F.substring(F.unhex(digest), 1, 16).alias("digest"),
                    F.char_length(text).cast("long").alias("chars"))
    rows = turns.select(F.col(id_col).cast("long").alias("conv_id"), turn.alias("turn"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select(F.col(id_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))
    return rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars"))).alias("turns"))


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sequence, from its id ranges in order: the smallest id, and the digest of all ids joined by commas."""
    current, first, digest = None, None, hashlib.sha256()
    for batch in batches:
        out = []
        for sequence, low, ids in zip(*(batch.column(c).to_pylist() for c in ("sequence", "low", "ids"))):
            if sequence == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                out.append((first, digest.hexdigest()))
            current, first, digest = sequence, low, hashlib.sha256(ids.encode())
        yield arrow_rows(out, _ENDS_ARROW)
    yield arrow_rows([(first, digest.hexdigest())] if current is not None else [], _ENDS_ARROW)


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """``turns`` of every different sequence with ``first`` (its smallest conversation), ``n`` and ``ends`` (digest of all its ids)."""
    turns = F.concat_ws("", F.transform("turns", lambda t: F.hex(t["digest"])))
    rows = landed(sequences.select("conv_id", "turns", F.unhex(F.sha2(turns, 256)).alias("sequence")))
    ranges = rows.groupBy("sequence", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.min("conv_id").alias("low"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = (ranges.repartition("sequence").sortWithinPartitions("sequence", "range").select("sequence", "low", "ids")
            .mapInArrow(_id_digests, "first long, ends string"))
    counts = rows.groupBy("sequence").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"))
    return (rows.select("turns", F.col("conv_id").alias("first")).join(ends, "first").join(counts, "first")
            .select("turns", "first", "n", "ends"))


class _Open:
    """A node on the path of the sweep, with what is known of it so far."""

    def __init__(self, chars: int):
        self.chars, self.conv, self.n, self.leaves, self.saved, self.ends, self.children = chars, None, 0, 0, 0, None, []

    def add(self, conv: int, n: int) -> None:
        self.conv, self.n = conv if self.conv is None else min(self.conv, conv), self.n + n

    def close(self, depth: int, out: list[tuple]) -> None:
        """Ends the subtree; only now the children's rows can name this node."""
        self.saved += (self.n - 1) * self.chars
        self.leaves = self.leaves or 1
        out.extend((*row[:2], self.conv, *row[3:]) for row in self.children)
        self.children = [(self.conv, depth, None, self.n, len(self.children), self.leaves, self.saved, self.ends)]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each container, whose sequences come sorted; its top node also keeps the heads above it."""
    container, path, before, stack, out = None, [], [], [], []

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            node = stack.pop()
            node.close(len(path) + len(stack), out)
            if stack:
                above = stack[-1]
                above.add(node.conv, node.n)
                above.leaves, above.saved = above.leaves + node.leaves, above.saved + node.saved
                above.children += node.children
            else:
                row = node.children[0]
                out.append((*row[:2], path[-1] if path else None, *row[3:], path))

    def rows() -> pa.RecordBatch:
        made = arrow_rows([row if len(row) == len(_NODE_ARROW) else (*row, None) for row in out], _NODE_ARROW)
        out.clear()
        return made

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("path", "head", "top", "turns", "first", "n", "ends"))
        for heads, head, top, turns, first, n, ends in zip(*columns):
            if (head, len(heads)) != container:
                close_to(0)
                container, path, before = (head, len(heads)), heads, []
                stack.append(_Open(top))
            shared = 0
            while shared < min(len(before), len(turns)) and before[shared] == turns[shared]:
                shared += 1
            close_to(shared + 1)
            stack.extend(_Open(turn["chars"]) for turn in turns[shared:])
            stack[-1].add(first, n)
            stack[-1].ends, before = ends, turns
        yield rows()
    close_to(0)
    yield rows()


def prefix_trie(sequences: DataFrame, capacity: int = 10_000) -> DataFrame:
    """Every node of the trie over ``sequences`` (see :func:`turn_sequences`), the root included.

    A node is a distinct run of first turns, named by ``conv_id``, the smallest conversation that begins with it, and its
    ``depth``. ``n_convs`` conversations do; ``ends_sha256`` is the SHA-256 of the ids of those that end there, ascending and joined by
    commas. ``n_leaves`` and ``saved_tokens`` sum over the node's subtree; a node saves the characters of its last turn for each
    conversation but one.

    Null roles and texts count as empty, null turn numbers come first, rows with equal numbers are ordered by content and
    repeated rows are turns of their own. Rows without a conversation id are left out. No conversations give no nodes.
    A container is held by one task and has at most ``capacity`` different sequences; equal conversations are one sequence,
    so no number of copies makes a container burst. The turn ids of a single conversation must fit in a task.
    """
    live = landed(distinct_sequences(sequences))
    smallest = live.agg(F.min("first")).first()[0]
    # the root's head is told to Spark as a column, as it would turn joins on a constant into cross joins
    live = live.select(F.array().cast("array<long>").alias("path"), F.least("first", F.lit(smallest).cast("long")).alias("head"),
                       F.lit(0).cast("long").alias("top"), "turns", "first", "n", "ends")
    settled, burst = [], []
    while True:
        crowded = landed(live.groupBy("head").count().filter(F.col("count") > capacity).select("head"))
        settled.append(live.join(crowded, "head", "left_anti").select(live.columns))
        if crowded.isEmpty():
            break
        moving = live.join(crowded, "head")
        following = F.get("turns", F.lit(0))
        heads = (moving.groupBy("head", "path", "top", following["digest"].alias("next")).agg(
            F.min("first").alias("low"), F.sum("n").alias("n"), F.max(F.when(F.size("turns") == 0, F.col("ends"))).alias("ends")))
        heads = landed(heads)
        burst.append(heads.groupBy("head", "path", "top").agg(
            F.sum("n").alias("n"), F.count("next").alias("n_children"), F.max("ends").alias("ends")))
        below = heads.filter("next IS NOT NULL").select(F.col("head").alias("above"), "next", "low")
        live = landed(moving.join(below, (F.col("head") == F.col("above")) & (following["digest"] == F.col("next"))).select(
            F.concat("path", F.array("head")).alias("path"), F.col("low").alias("head"), following["chars"].alias("top"),
            F.slice("turns", F.lit(2), F.size("turns")).alias("turns"), "first", "n", "ends"))
    return _nodes(settled, burst)


def _nodes(settled: list[DataFrame], burst: list[DataFrame]) -> DataFrame:
    """The nodes below all containers and the burst heads above them, whose sums come from everything under them."""
    depth = F.size("path").alias("depth")
    swept = (reduce(DataFrame.unionByName, settled).withColumn("depth", depth).repartition("head", "depth").sortWithinPartitions("head", "depth", "turns")
             .mapInArrow(_sweep, f"{_NODE}, path array<long>"))
    no_ends = F.sha2(F.lit(""), 256)
    if burst:
        swept = landed(swept)
        saved = (F.col("n") - 1) * F.col("top")
        heads = reduce(DataFrame.unionByName, burst)
        sums = swept.filter("path IS NOT NULL").select("path", "n_leaves", "saved_tokens").unionByName(
            heads.select(F.concat("path", F.array("head")).alias("path"), F.lit(0).cast("long").alias("n_leaves"), saved.alias("saved_tokens")))
        sums = (sums.select("n_leaves", "saved_tokens", F.posexplode("path").alias("depth", "conv_id")).groupBy("depth", "conv_id")
                .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
        tops = heads.select(F.col("head").alias("conv_id"), depth, F.get("path", F.size("path") - 1).alias("parent_conv_id"),
                            F.col("n").alias("n_convs"), "n_children", F.col("ends").alias("ends_sha256"))
        swept = swept.drop("path").unionByName(tops.join(sums, ["conv_id", "depth"]))
    return swept.select(*[f.split()[0] for f in _NODE.split(", ")]).withColumn("ends_sha256", F.coalesce("ends_sha256", no_ends))
