"""Whitening of embeddings from exact second moments.

Every entry becomes an integer. A task takes the least value of each dimension off and packs the bits
that are left into planes, one per dimension and bit, with 64 rows to a word. The cross-product of two
dimensions is then a weighted sum of the popcounts of ANDed planes: exact, in any order and at any
number of rows. Only these sums, the square of the dimensions in number, reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus

#: Rows whose bits are packed at a time.
CHUNK_ROWS = 1 << 14


def _entries(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in Python's unbounded integers, from bit planes.

    A last dimension that is 1 in every row is added, so the result also holds the sums and the count.
    """
    low = np.append(rows.min(axis=0), 0).astype(object)
    shifted = np.column_stack([(rows - rows.min(axis=0)).astype(np.uint64), np.ones(len(rows), np.uint64)])
    shifted = np.ascontiguousarray(np.pad(shifted, ((0, -len(rows) % 64), (0, 0))).T)
    planes = [np.packbits((shifted >> np.uint64(bit)).astype(np.uint8) & 1, axis=1).view(np.uint64)
              for bit in range(int(shifted.max()).bit_length())]
    total = np.zeros((len(shifted), len(shifted)), object)
    for p, left in enumerate(planes):
        for q, right in enumerate(planes[p:], p):
            ones = np.array([np.bitwise_count(plane & right).sum(axis=1, dtype=np.int64) for plane in left])
            total += (ones if p == q else ones + ones.T).astype(object) * (1 << (p + q))
    return total + np.outer(low, total[-1]) + np.outer(total[-1], low) + len(rows) * np.outer(low, low)


def _partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cross-products of a partition, as rows of i, j (i or more) and their sum."""
    total, kept = 0, []
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            kept.append(_entries(batch.column("x")))
        if kept and (batch is None or sum(map(len, kept)) >= CHUNK_ROWS):
            total, kept = total + cross_products(np.concatenate(kept)), []
    if not np.isscalar(total):
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                          pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], ["i", "j", "s"])


class Whitening:
    """A whitening fitted on all vectors of a table: uncorrelated components of variance 1.

    An entry c counts as the integer floor(``scale`` * c) + ``shift``. Rows whose vector is null, or holds
    null, non-finite or (scaled) more than 64-bit entries, take no part, nor do vectors of another length than most.
    Repeated rows and ids count separately. Components are numbered by falling variance; directions in
    which the vectors do not vary have none. An empty table gives an empty result.
    """

    def __init__(self, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64,
                 shift: int = 1_000_000, components: int = 32):
        vector = F.col(vector_col).cast("array<double>")
        whole = F.forall(vector, lambda c: F.coalesce(F.abs(c * scale) < float(2**62), F.lit(False)))
        rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector")).filter(whole)
        lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
        self.size = lengths.length if lengths else 0
        self.rows = rows.filter(F.size("vector") == self.size).select(
            "id", F.transform("vector", lambda c: F.floor(c * scale) + F.lit(shift).cast("long")).alias("x"))
        self.n, self.sums, covariance = self._moments()
        variances, vectors_ = np.linalg.eigh(covariance)
        order = np.argsort(-variances)[:components]
        order = order[variances[order] > variances.max(initial=0) * self.size * np.finfo(float).eps]
        self.variances, self.directions = variances[order], vectors_[:, order]
        self.explained = (self.variances / np.trace(covariance)).tolist() if len(order) else []

    def _moments(self) -> tuple[int, list[int], np.ndarray]:
        """Count, sums and covariance matrix; the matrix is rounded only once, from exact fractions."""
        total = np.zeros((self.size + 1, self.size + 1), object)
        found = self.rows.select("x").mapInArrow(_partial_products, "i int, j int, s decimal(38,0)").groupBy("i", "j").agg(F.sum("s"))
        for i, j, s in found.collect():
            total[i, j] = total[j, i] = int(s)
        n, sums = total[-1, -1], total[-1, :-1]
        centred = n * total[:-1, :-1] - np.outer(sums, sums)
        return n, sums.tolist(), (centred / (n * n or 1)).astype(np.float64)

    def transform(self) -> DataFrame:
        """``id``, ``deviation`` and ``whitened`` (an array, one number per component) of every vector.

        ``deviation`` is the exact sum over the dimensions of (n * x - sum) ** 2.
        """
        n, middle = self.n, [s // (self.n or 1) for s in self.sums]
        rest = np.array([s - n * m for s, m in zip(self.sums, middle)], np.int64)
        middle = np.array(middle, np.int64)
        matrix = self.directions / np.sqrt(self.variances)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    near = _entries(batch.column("x")) - middle
                    fits = (int(np.abs(near).max(initial=0)) + 1) ** 2 * n * n * len(middle) < 2**63
                    scaled = (near if fits else near.astype(object)) * n - rest
                    whitened = (near - rest / n) @ matrix
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id"), pa.array((scaled * scaled).sum(axis=1).tolist(), pa.decimal128(38, 0)),
                         pa.array(list(whitened), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

        kind = self.rows.schema["id"].dataType.simpleString()
        return self.rows.mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>")

    def identity_error(self) -> float:
        """How far the covariance of the whitened vectors is from the identity: its largest wrong entry."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(w.T @ w for w in (_entries(b.column("whitened")) for b in batches if b.num_rows))
            if not np.isscalar(total):
                i, j = np.indices(total.shape).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "s"])

        if not self.explained:
            return 0.0
        products = self.transform().select("whitened").mapInArrow(run, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s"))
        wanted = F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0)
        return products.agg(F.max(F.abs(F.col("s") / self.n - wanted))).first()[0]


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's whitened components, a row each, with the share of variance that a component explains.

    ``deviation`` is null where it exceeds a 64-bit number.
    """
    model = Whitening(read_corpus(spark, tables, "embeddings"))
    rows = model.transform().select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened",
                       F.get(explained, F.col("at")).alias("explained"),
                       F.lit(model.identity_error()).alias("identity_error"))
