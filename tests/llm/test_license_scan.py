import re

from llm_rows import rows_of

from tidemark.llm import license_scan as ls


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _places(text, phrase):
    found, phrase = _words(text), phrase.split()
    return [i for i in range(len(found)) if found[i:i + len(phrase)] == phrase]


def test_phrases_match_a_plain_search(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    expected = []
    for r in docs:
        places = [(i, t.label) for t in ls.PHRASES for i in _places(r.text, t.text)]
        starts = [i for i, _ in places]
        expected.append((r.doc_id, len(_words(r.text)), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    found = ls.document_licenses(spark, tables)
    assert rows_of(found.drop("labels", "score")) == sorted(expected)
    for r in found.collect():
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert 0 <= r.score <= 1 and (r.score == 1) >= (r.n_base > 0)


def test_repeated_overlapping_and_edited_notices(spark):
    """Made-up texts around licence phrases."""
    bsd = ls.NOTICES[6].text
    edited = bsd.replace("with or without", "either with or without any").replace("are permitted", "permitted")
    texts = ["cc by nc, CC-BY-NC 4.0; cc by cc by nc", "under the mit license under the MIT License", "the mit license", bsd + " x " + bsd,
             "so: " + edited, " ".join(bsd.split()[::2]), "GNU General Public License, version 3", "gnu general public license version 4"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ls.license_spans(docs, ls.PHRASES + ls.NOTICES)
    assert rows_of(found.filter("similarity = 1").select("id", "label", "start", "length")) == [
        (0, "cc-by-nc", 0, 3), (0, "cc-by-nc", 3, 3), (0, "cc-by-nc", 10, 3), (1, "mit", 0, 4), (1, "mit", 4, 4),
        (3, "bsd", 0, 21), (3, "bsd", 22, 21), (6, "gpl-3", 0, 6)]
    assert [(r.id, r.label, r.start) for r in found.filter("similarity < 1").collect()] == [(4, "bsd", 1)]


def test_odd_rows(spark, odd_documents):
    assert ls.license_spans(odd_documents, ls.PHRASES).count() == 0
    extra = odd_documents.selectExpr("doc_id", "concat(text, ' Apache License, Version 2') AS text", "kept AS words", "digest AS run",
                                     "n_chars AS at", "lang AS label")
    found = ls.license_spans(extra.unionByName(extra), ls.PHRASES)
    assert rows_of(found.select("id", "start")) == sorted(
        [(1, 4), (2, 4), (4, 0), (None, 4), (5, 2), (6, 2), (7, 20000), (8, 3), (8, 6)], key=lambda r: (r[0] is None, r))
    assert ls.license_spans(odd_documents.limit(0), ls.PHRASES).count() == 0
