import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from llm_rows import rows_of

from tidemark.llm import byte_bpe

RANKS = byte_bpe.read_ranks()
SMALL_LEAVES = byte_bpe.ByteBpe(RANKS, leaf_chars=3)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aethé s'\n\t\x1c 　 12.!ßc漢😀rvl")), max_size=300))
def test_joined_halves_equal_one_pass(text):
    ids = SMALL_LEAVES.encode(text)
    assert ids.tolist() == SMALL_LEAVES.vocabulary.encode_ordinary(text)
    assert SMALL_LEAVES.decode(ids) == text.encode()


def test_long_runs_without_a_safe_cut():
    for text in ("a" * 5000, " " * 5000, "the " * 3000, "'re" * 900, "x" * 700 + " " * 700 + "y" * 700):
        coder = byte_bpe.ByteBpe(RANKS, leaf_chars=100)
        assert coder.encode(text).tolist() == coder.vocabulary.encode_ordinary(text)


@pytest.mark.parametrize("text, matches", [
    (" " * 2_000_000, [" " * 2_000_000]), ("a" + "\n \t" * 700_000 + "b", ["a", ("\n \t" * 700_000)[:-1], "\t", "b"]),
    ("x" + " " * 1_000_000 + "y z", ["x", " " * 999_999, " y", " z"])])
def test_white_space_too_long_for_the_matcher(text, matches):
    coder = byte_bpe.ByteBpe(RANKS)
    ids = coder.encode(text)
    assert ids.tolist() == [i for match in matches for i in coder.unsplit.encode_ordinary(match)]
    assert coder.decode(ids) == text.encode()


def test_documents_match_the_plain_encoder(spark, tables):
    coder = SMALL_LEAVES.vocabulary
    expected = []
    for r in spark.read.parquet(f"{tables}/documents.parquet").collect():
        ids = coder.encode_ordinary(r.text or "")
        expected.append((r.doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((r.text or "").encode()).hexdigest()))
    assert rows_of(byte_bpe.document_tokens(spark, tables)) == sorted(expected)


def test_odd_rows(spark, odd_documents):
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_documents)).collect()
    assert sorted((str(r.id), bytes(r.decoded).decode()) for r in decoded) == sorted(
        (str(r.doc_id), r.text or "") for r in odd_documents.collect())
    assert byte_bpe.encode_texts(odd_documents.limit(0)).count() == 0
