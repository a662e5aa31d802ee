import random

import numpy as np
import xxhash
from llm_rows import rows_of

from tidemark.llm import simhash_dedup as sd
from tidemark.llm.components import components


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(prints, distance):
    """Smallest id reachable, by comparing every pair."""
    values = sorted(set(p for _, p in prints))
    root = {v: v for v in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    smallest = {}
    for i, p in prints:
        smallest[find(p)] = min(i, smallest.get(find(p), i))
    return {i: smallest[find(p)] for i, p in prints}


def test_matches_brute_force(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    prints = [(r.doc_id, _plain_fingerprint(r.text)) for r in docs]
    groups = _plain_components(prints, 4)
    assert rows_of(sd.document_near_copies(spark, tables)) == sorted((i, f"{p:016x}", groups[i]) for i, p in prints)


def test_crowded_buckets_are_cut_without_losing_links(spark):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(300)}
    values |= {rng.getrandbits(64) for _ in range(300)}
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    df = spark.createDataFrame(signed, "fingerprint long")
    expected = _plain_components([(v, v) for v in values], 4)
    expected = {frozenset(v for v in values if expected[v] == r) for r in set(expected.values())}
    for bucket_rows in (16, 8192):
        found = {}
        for node, root in components(sd.close_links(df, 4, bucket_rows)).collect():
            found.setdefault(root, set()).add(node % 2**64)
        assert {frozenset(s) for s in found.values()} == {s for s in expected if len(s) > 1}


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    assert {r.root for r in components(chain).collect()} == {0}
    assert components(chain.limit(0)).count() == 0


def test_odd_rows(spark, odd_documents):
    found = {(r.id, r.text_hash): r.component_id for r in sd.near_copies(odd_documents).collect()}
    groups = {}
    for (i, _), component in found.items():
        groups.setdefault(i, set()).add(component)
    assert groups[1] == groups[2] == {1} and groups[3] == groups[4] == {3} and groups[None] == {None}
    kept = sd.drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "5", "6", "7", "8", "8", "None"]
    assert sd.drop_near_copies(odd_documents.limit(0)).count() == 0
