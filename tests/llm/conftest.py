import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or longer rows."""
    def build(rows):
        full = [(*r, *[None] * (5 - len(r))) for r in rows]
        return spark.createDataFrame(full, SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows for the tests: nulls everywhere, repeated rows and ids, no words, one long text."""
    return [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (4, "other text here"),
            (None, "a null id with a few words"), (None, "a null id with a few words"), (5, "é" * 50),
            (6, "x y z " * 20_000), (7, "\n\n"), (8, None, None, None, None), (9, "one. two? three!", "en", "a", 3)]
