import os

import pytest

#: Made-up documents with the shapes that break text jobs: null and empty texts, ties, repeated rows
#: and repeated or missing ids.
ODD_DOCUMENTS = [(1, "Same words here now"), (2, "same WORDS here now"), (2, "same WORDS here now"), (3, None), (4, ""),
                 (None, "no id at all"), (None, "no id at all"), (5, "Ünï CÖDE"), (6, "ünï cÖde"), (7, "word " * 20000),
                 (8, "same words here"), (8, "another text under the same id")]


@pytest.fixture
def odd_documents(spark):
    """The odd documents with extra columns named like an operator's own."""
    rows = [(i, t, "en", "a", 0, True, "x") for i, t in ODD_DOCUMENTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "kept boolean, digest string")


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
