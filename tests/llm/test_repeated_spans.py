import hashlib
import random
from collections import Counter

import pytest
from llm_rows import rows_of

from tidemark.llm import repeated_spans as rs


def _plain(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[s:s + length] for _, t in texts for s in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - length + 1):
            if seen[t[s:s + length]] > 1:
                gone[s:s + length] = b"\1" * length
        runs = sum(1 for k in range(len(t)) if gone[k] and (k == 0 or not gone[k - 1]))
        out.append((i, len(t), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()))
    return sorted(out, key=str)


def _digest(df):
    return sorted(((r.id, len(r.text), len(r.text) - len(r.kept), len(r.spans), hashlib.sha256(r.kept).hexdigest())
                   for r in df.collect()), key=str)


@pytest.mark.parametrize("crowd", [2, 50_000])
def test_made_up_repeats(spark, crowd):
    """Made-up texts over a tiny alphabet, with shared passages in changing surroundings and periodic parts."""
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("abé ", k=n))
    common = [word(60) for _ in range(4)]
    rows = [(i, word(rng.randrange(80)) + rng.choice(common)[rng.randrange(20):] + word(rng.randrange(50))) for i in range(150)]
    rows += [(200, "ab" * 90), (201, "x" * 100), (202, None), (203, ""), (None, rows[0][1]), (204, rows[5][1]), (204, rows[5][1])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    assert _digest(rs.drop_repeated(df, length=30, gram=8, crowd=crowd)) == _plain(rows, 30)
    assert rs.drop_repeated(df.limit(0)).count() == 0


def test_long_texts_are_cut_in_steps(spark):
    rng = random.Random(6)
    passage = "".join(rng.choices("abcdefgh", k=3000))
    rows = [(1, "".join(rng.choices("abcdefgh", k=1_200_000)) + passage), (2, passage[5:] + "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert [(r.id, [tuple(s) for s in r.spans]) for r in rs.drop_repeated(df).orderBy("id").collect()] == [
        (1, [(1_200_005, 1_203_000)]), (2, [(0, 2995)])]


def test_documents(spark, tables):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    assert rows_of(rs.documents_without_repeats(spark, tables)) == sorted(_plain(rows, 400))
