import math
import random

import numpy as np
import pytest
from llm_rows import rows_of

from tidemark.llm import top_k as tk


def _plain(rows, wanted, k):
    vectors = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (i, q) in enumerate(vectors):
        if wanted(i):
            scored = sorted((-sum(a * b for a, b in zip(q, x)), j) for m, (j, x) in enumerate(vectors) if m != n)
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_matches_brute_force(spark, tables):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    assert rows_of(tk.embedding_neighbours(spark, tables)) == _plain(rows, lambda i: i % 50 == 0, 5)


@pytest.mark.parametrize("block_rows", [7, 8192])
def test_ties_repeats_and_broken_vectors(spark, block_rows):
    rng = random.Random(5)
    rows = [(i, [float(rng.randint(-1, 1)) for _ in range(3)]) for i in range(60)]
    rows += [(3, [1.0, 1.0, 1.0]), (3, [1.0, 1.0, 1.0]), (70, None), (71, [1.0, None, 1.0]), (72, [math.nan, 1.0, 1.0]),
             (73, [math.inf, 1.0, 1.0])]
    df = spark.createDataFrame([(*r, "x") for r in [*rows, (None, [1.0, 1.0, 1.0])]], "vec_id long, embedding array<double>, score string")
    vectors = tk.integer_vectors(df, "vec_id", "embedding", 256)
    assert rows_of(tk.top_k(vectors, vectors, 4, 5, block_rows)) == _plain(rows, lambda i: True, 4)
    few = vectors.filter("id < 3")
    assert tk.top_k(few, few, 4).count() == 6
    assert tk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_large_components(spark):
    df = spark.createDataFrame([(0, [2.0**20, 1.0]), (1, [2.0**21, 3.0]), (2, [2.0**21, 2.0])], "vec_id long, embedding array<double>")
    vectors = tk.integer_vectors(df, "vec_id", "embedding", 256)
    assert rows_of(tk.top_k(vectors.filter("id = 0"), vectors)) == [
        (0, 1, 1, 2**57 + 3 * 2**16), (0, 2, 2, 2**57 + 2 * 2**16)]


@pytest.mark.parametrize("size, kind", [(2**11, np.float32), (2**12, np.float64), (2**25, np.float64), (2**26, np.int64)])
def test_products_are_exact_in_the_shortest_type(size, kind):
    rows = [[size - 1, 1 - size], [size, 3], [size - 1, size - 1]]
    queries, candidates = tk.exact_form(np.array(rows), np.array(rows))
    assert queries.dtype == candidates.dtype == kind
    assert tk.inner_products(queries, candidates).tolist() == [[sum(a * b for a, b in zip(q, x)) for x in rows] for q in rows]
