import re

import numpy as np
import pytest
from llm_rows import rows_of

from tidemark.llm import mixing


def test_targets_stop_at_the_cap_and_pass_the_rest_on():
    targets = mixing.source_targets([100, 1000, 0, 1000], [3, 1, 2, 3], 1.5, 2)
    assert targets[0] == 200 and targets[2] == 0
    assert sum(targets) == pytest.approx(1.5 * 2100)
    assert all(t <= 2 * s for t, s in zip(targets, [100, 1000, 0, 1000]))


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 1000])
def test_permutation_hits_every_block_once(size):
    index = np.arange(size)
    out = mixing.permuted(index, np.full(size, size), np.full(size, 5))
    assert sorted(out) == list(index)


def test_shards_share_all_slots():
    slots, shards = np.array([5, 0, 300, 1000]), 14
    draws = [mixing.shard_slots_of(shard, shards, slots, 100, 3) for shard in range(shards)]
    assert all(n.sum() == 100 for _, n in draws[:-1])
    after = np.zeros_like(slots)
    for first, n in draws:
        assert (first == after).all()
        after += n
    assert (after == slots).all()


def test_document_mix(spark, tables):
    rows = mixing.document_mix(spark, tables).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert {r.doc_id: r.size for r in rows} == {i: len(re.findall(mixing.WORD, t or "")) for i, t in texts.items()}
    taken, targets = {}, {}
    for r in rows:
        assert r.taken <= 2 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        targets[source[r.doc_id]] = r.target
    for name, target in targets.items():
        assert taken[name] == pytest.approx(target, abs=128)
    assert rows_of(mixing.document_mix(spark, tables)) == sorted(map(tuple, rows))


def test_mixed_documents_hold_the_taken_words(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    words = {}
    for r in mixing.Mix(docs).documents().collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(re.findall(mixing.WORD, r.text))
    assert words == {r.doc_id: r.taken for r in mixing.document_mix(spark, tables).collect() if r.taken}


def test_odd_rows(spark, odd_documents):
    mix = mixing.Mix(odd_documents)
    assert mix.places().count() == odd_documents.count()
    out = mix.documents()
    assert out.columns == odd_documents.columns
    assert None in {r.doc_id for r in out.collect()}  # the source is wanted 1.5 times, so every word is taken
    assert mixing.Mix(odd_documents.limit(0)).documents().count() == 0
