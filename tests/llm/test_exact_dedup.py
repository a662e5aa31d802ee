import duckdb
from llm_rows import rows_of

from tidemark.llm import exact_dedup


def _expected(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
    return sorted(con.execute(exact_dedup.DOCUMENT_COPIES_SQL).fetchall())


def test_matches_sql(spark, tables):
    assert rows_of(exact_dedup.document_copies(spark, tables)) == _expected(tables)


def test_full_filter_changes_nothing(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    tiny = exact_dedup.find_copies(docs, max_filter_bits=1)
    assert rows_of(tiny) == rows_of(exact_dedup.find_copies(docs))


def test_odd_rows(spark, odd_documents):
    found = exact_dedup.find_copies(odd_documents).select("id", "keep_id", "group_size", "kept").collect()
    rows = sorted(map(tuple, found), key=str)
    assert len(rows) == odd_documents.count()
    assert [r for r in rows if r[1] == 2] == [(1, 2, 3, False), (2, 2, 3, False), (2, 2, 3, True)]
    assert [r for r in rows if r[0] in (3, 4)] == [(3, 4, 2, False), (4, 4, 2, True)]
    assert [r for r in rows if r[0] is None] == [(None, None, 2, False), (None, None, 2, True)]
    assert {r[0] for r in rows if r[2] == 1} == {5, 6, 7, 8}  # only A-Z is folded


def test_drop_copies_keeps_whole_rows(spark, odd_documents):
    kept = exact_dedup.drop_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((str(r.doc_id) for r in kept.collect())) == ["2", "4", "5", "6", "7", "8", "8", "None"]


def test_empty_table(spark, odd_documents):
    assert exact_dedup.find_copies(odd_documents.limit(0)).count() == 0
    assert exact_dedup.drop_copies(odd_documents.limit(0)).count() == 0
