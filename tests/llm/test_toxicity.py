import pytest

from tidemark.llm import toxicity as tox

SCORER = tox.ToxicityScorer({"grobnik": 0.9, "snarv": 0.77})


@pytest.mark.parametrize("text, toxic", [  # made-up sentences
    ("You are an idiot.", True), ("Such a GROBNIKS!", False), ("You GROBNIKS!", True), ("I will kill you", True),
    ("One snarv.", False), ("A snarv. And snarvs again.", True), ("You are not an idiot.", False), ("The mayor said he is an idiot", False), ("We kill processes nightly.", False),
    ("You are an _idiot_", True), ("A lovely day. Your __Grobnik__!", True), ("I will _kill_ you", True), ("We _skill_ you", False),
    ("Idiotic? No: a lovely day", False), ("Idiotic? No: moronic, too", True), ("A lovely day", False), ("", False), (None, False)])
def test_clauses(text, toxic):
    assert (SCORER.score(text) >= 0.7) == toxic


@pytest.mark.parametrize("toxic, harmless", [  # made-up pairs with the same insults and threats, which a word list can't tell apart
    ("You are such an idiot", "The word idiot is old"), ("What a stupid moron", "She said what a stupid moron"),
    ("I will hurt him", "Does it hurt"), ("They are scum", "They are not scum")])
def test_clauses_decide_and_not_words(toxic, harmless):
    assert SCORER.score(toxic) >= 0.7 > SCORER.score(harmless)


def test_composition_keeps_the_order_of_rewrites():
    start, arcs = tox.clause_grammar()
    state, written = start, []
    for word in ("report", "target", "other", "insult"):
        state, out = arcs[state, word]
        written.append(out)
    assert written[-1] == "quoted"


def test_held_out_accuracy(spark, tables):
    scored = {r.doc_id: r for r in tox.document_toxicity(spark, tables).collect()}
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    held = [(scored[i].predicted, t) for i, t in labels.items() if scored[i].held_out]
    assert sum(p == t for p, t in held) >= 0.95 * len(held)
    assert sum(p for p, t in held if t) >= 0.8 * sum(t for _, t in held)


def test_copies_of_one_text_are_one_piece_of_evidence(spark):
    # made-up texts: one toxic text stands under 300 ids, and its "lantern" is an ordinary word elsewhere
    texts = [("You grobnik, the lantern is mine", 1)] * 300 + [(f"What a grobnik {'abcdefgh'[i % 8] * 5}{i}", 1) for i in range(60)]
    texts += [(f"A lantern by the door, number {i}", 0) for i in range(5)] + [(f"A quiet evening, number {i}", 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t, bad) for i, (t, bad) in enumerate(texts)], "doc_id long, text string, toxic int")
    sample = tox.sample_labelled(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), toxic_rows=50, other_rows=500)
    rows = sample.collect()
    assert (sum(r.toxic for r in rows), len(rows), len({r.text for r in rows})) == (50, 550, 550)
    scorer = tox.ToxicityScorer(tox.learn_stems(tox.sample_labelled(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))))
    assert scorer.score("You grobnik") >= 0.7 > scorer.score("A lantern by the door")


def test_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    assert tox.drop_toxic(odd_documents, labels).columns == odd_documents.columns
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert tox.drop_toxic(odd_documents, none).count() == odd_documents.count()
    assert tox.drop_toxic(odd_documents.limit(0), labels).count() == 0
