import math
from fractions import Fraction

import numpy as np

from tidemark.llm import whitening
from tidemark.llm.whitening import Whitening, cross_products


def test_cross_products_are_exact_at_any_size():
    rng = np.random.default_rng(3)
    for rows, high in ((1, 5), (64, 300), (1000, 2**40), (77, 2**61)):
        x = rng.integers(-high, high, (rows, 7))
        exact = np.column_stack([x, np.ones(rows, np.int64)]).astype(object)
        assert (cross_products(x) == exact.T @ exact).all()


def test_matches_plain_whitening(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    x = {r.vec_id: [math.floor(64 * c) + 1_000_000 for c in r.embedding] for r in rows}
    n, sums = len(x), [sum(v) for v in zip(*x.values())]
    centred = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(v, sums)] for v in x.values()])
    covariance = centred.T @ centred / n
    variances = np.linalg.eigvalsh(covariance)[::-1]
    found = whitening.whitened_embeddings(spark, tables).collect()
    assert sorted({(r.vec_id, r.component) for r in found}) == [(i, c) for i in sorted(x) for c in range(1, 33)]
    assert len(found) == 32 * n
    whitened = np.zeros((n, 32))
    place = {i: at for at, i in enumerate(x)}
    for r in found:
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums))
        assert math.isclose(r.explained, variances[r.component - 1] / variances.sum(), rel_tol=1e-9)
        whitened[place[r.vec_id], r.component - 1] = r.whitened
    error = np.abs(whitened.T @ whitened / n - np.eye(32)).max()
    assert error < 1e-9 and found[0].identity_error < 1e-9
    # each component is a projection on an eigenvector of the covariance
    directions = np.linalg.lstsq(centred, whitened * np.sqrt(variances[:32]), rcond=None)[0]
    assert np.allclose(np.linalg.norm(directions, axis=0), 1, atol=1e-9)
    assert np.allclose(covariance @ directions, directions * variances[:32], atol=1e-9 * variances[0])


def test_odd_rows(spark):
    """Made-up vectors: null and non-finite entries, other lengths, repeated rows and ids, and a flat dimension."""
    vectors = [(1, [0.0, 1.0, 5.0], "a"), (1, [0.0, 1.0, 5.0], "a"), (None, [2.0, 0.0, 5.0], "b"), (2, [3.0, 3.0, 5.0], None),
               (3, None, "c"), (4, [1.0, None, 5.0], "c"), (5, [1.0, math.nan, 5.0], "c"), (6, [math.inf, 1.0, 5.0], "c"),
               (7, [1e300, 1.0, 5.0], "c"), (8, [1.0], "c"), (9, [], "c")]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, whitened string")
    model = Whitening(df)
    found = model.transform().collect()
    assert sorted(str(r.id) for r in found) == ["1", "1", "2", "None"] and {len(r.whitened) for r in found} == {2}
    assert model.n == 4 and model.identity_error() < 1e-12 and math.isclose(sum(model.explained), 1)
    same = Whitening(df.filter("vec_id = 1"))
    assert same.explained == [] and [r.whitened for r in same.transform().collect()] == [[], []]
    none = Whitening(df.limit(0))
    assert none.transform().count() == 0 and none.identity_error() == 0
