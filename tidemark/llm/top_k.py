"""Exact top-k search by inner product with a pivot table.

For every vector the distances to a fixed set of pivots are computed once. By the triangle inequality
the largest difference between a query's and a candidate's pivot distances is a lower bound of their
distance, hence, with both lengths known, an upper bound of their inner product. Candidates are
evaluated in the order of this bound until the next bound is below the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.corpus import landed, read_corpus


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``copy`` (numbers rows that repeat an id) and ``vector``: floor(scale * x) of each component as long.

    Vectors that are null or hold a null or non-finite component are left out, and so are rows without an id.
    """
    v = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & v.isNotNull() & F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = vectors.filter(usable).select(F.col(id_col).cast("long").alias("id"), F.transform(
        v, lambda x: F.floor(x.cast("double") * scale)).cast("array<long>").alias("vector"))
    return whole.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("vector")))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled with zeros."""
    lengths, out = np.diff(column.offsets.to_numpy()), np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def exact_form(queries: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both in the shortest floating-point type that holds every partial sum of their products exactly, else as long integers."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[-1]
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return queries.astype(kind), candidates.astype(kind)


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products of vectors in their :func:`exact_form`."""
    return (candidates @ queries.T).T.astype(np.int64)


def best_of_block(query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best candidates, best first, ties to smaller ids.

    ``query`` and ``vectors`` are in their :func:`exact_form`, ``bounds`` are upper bounds of the scores. Steps double, so few candidates are sorted or scored
    when the bounds are tight.
    """
    left, kept, scores, step = np.flatnonzero(~own), np.empty(0, np.int64), np.empty(0, np.int64), max(64, k)
    while len(left):
        cut = np.argpartition(-bounds[left], step - 1)[:step] if len(left) > step else np.arange(len(left))
        kept = np.r_[kept, left[cut]]
        scores = np.r_[scores, inner_products(query[None], vectors.take(left[cut], axis=0))[0]]
        if len(scores) > k:  # only rows that may stay are sorted
            ahead = scores >= np.partition(scores, -k)[-k]
            kept, scores = kept[ahead], scores[ahead]
        order = np.lexsort((ids[kept], -scores))[:k]
        kept, scores, left = kept[order], scores[order], np.delete(left, cut)
        if len(kept) == k:
            left = left[bounds[left] >= scores[-1]]
        step *= 2
    return kept, scores


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, pivots: int = 32, block_rows: int = 8192) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` best candidates by inner product.

    Both tables have ``id``, ``copy`` and ``vector`` as from :func:`integer_vectors`; a row is no
    candidate of its own. Ties go to the smaller id, and each of several rows with one id has its own
    place. Vectors of different length compare as if filled with zeros. Queries and candidates are
    cut into blocks; each pair of blocks is searched in one task and only its ``k`` best rows per query
    move on. With fewer candidates than ``k`` all are returned, and empty tables give no rows.
    """
    spark = candidates.sparkSession
    width = max(candidates.agg(F.max(F.size("vector"))).first()[0] or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    chosen = candidates.orderBy(F.xxhash64("id", "copy"), "id", "copy").limit(pivots).select("vector").toArrow()
    table = spark.sparkContext.broadcast(_matrix(chosen.column(0).combine_chunks(), width).astype(float))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the distances to the pivots: the pivot table."""
        for batch in batches:
            rows, pivot = _matrix(batch.column("vector"), width).astype(float), table.value
            squares = (rows**2).sum(1)[:, None] + (pivot**2).sum(1) - 2 * rows @ pivot.T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(np.sqrt(np.maximum(squares, 0))), pa.list_(pa.float64()))],
                                             [*batch.schema.names, "distances"])

    def blocked(rows: DataFrame, own: str, other: str, other_blocks: int, own_blocks: int) -> DataFrame:
        measured = rows.select("id", "copy", "vector").mapInArrow(measure, "id long, copy int, vector array<long>, distances array<double>")
        return measured.select("*", F.pmod(F.xxhash64("id", "copy"), F.lit(own_blocks)).alias(own),
                               F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        out = {"query_id": [], "query_copy": [], "id": [], "copy": [], "score": []}
        if asked.num_rows and offered.num_rows:
            arrays = [{c: t.column(c).combine_chunks() for c in ("id", "copy", "vector", "distances")} for t in (asked, offered)]
            (q_ids, q_copies, q, q_far), (ids, copies, x, far) = (
                (a["id"].to_numpy(), a["copy"].to_numpy(), _matrix(a["vector"], width),
                 a["distances"].flatten().to_numpy().reshape(len(a["id"]), -1)) for a in arrays)
            squares, q_squares = ((v.astype(float) ** 2).sum(1) for v in (x, q))
            q, x = exact_form(q, x)
            by_pivot = np.ascontiguousarray(far.T)
            for i in range(len(q)):
                nearest = np.zeros(len(x))
                for distances, own in zip(by_pivot, q_far[i]):
                    np.maximum(nearest, np.abs(distances - own), out=nearest)
                reach = q_squares[i] + squares
                bounds = (reach - nearest**2) / 2 + 1e-9 * reach + 1e-6  # slack for rounding
                at, scores = best_of_block(q[i], bounds, ids, x, (ids == q_ids[i]) & (copies == q_copies[i]), k)
                for name, values in (("query_id", [q_ids[i]] * len(at)), ("query_copy", [q_copies[i]] * len(at)), ("id", ids[at]),
                                     ("copy", copies[at]), ("score", scores)):
                    out[name].extend(values)
        return pa.table({n: pa.array(v, pa.int32() if "copy" in n else pa.int64()) for n, v in out.items()})

    query_blocks, blocks = queries.count() // block_rows + 1, candidates.count() // block_rows + 1
    pairs = ["query_block", "block"]
    found = (blocked(queries, *pairs, blocks, query_blocks).groupBy(*pairs)
             .cogroup(blocked(candidates, *pairs[::-1], query_blocks, blocks).groupBy(*pairs))
             .applyInArrow(search, "query_id long, query_copy int, id long, copy int, score long"))
    order = Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "id", "copy")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by integer inner product."""
    vectors = landed(integer_vectors(read_corpus(spark, tables, "embeddings"), "vec_id", "embedding", 256))
    return top_k(vectors.filter("id % 50 = 0"), vectors).withColumnRenamed("id", "vec_id")
