import numpy as np

from tidemark.llm import quality


def test_posteriors_find_the_reliable_heuristics():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.7
    right = rng.random((4000, 5)) < np.array([0.95, 0.9, 0.9, 0.6, 0.8])
    patterns, index, counts = np.unique(np.where(right, truth[:, None], ~truth[:, None]).astype(int), axis=0,
                                        return_inverse=True, return_counts=True)
    posterior = quality.pattern_posteriors(patterns, counts.astype(float))[index.ravel()]
    assert ((posterior > 0.5) == truth).mean() > 0.95


def test_accuracy_on_labels_never_seen(spark, tables):
    kept = {r.doc_id: r.kept for r in quality.document_quality(spark, tables).collect()}
    labels = [(kept[r.doc_id], r.quality) for r in spark.read.parquet(f"{tables}/labels.parquet").collect()]
    good, bad = [k for k, q in labels if q], [k for k, q in labels if not q]
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.25 * len(bad)


def test_odd_rows(spark, odd_documents):
    scores = quality.score_quality(odd_documents).collect()
    assert len(scores) == odd_documents.count()
    assert all(r.score == 0 for r in scores if r.id in (3, 4))
    assert quality.score_quality(odd_documents.limit(0)).count() == 0
