import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table from texts or from (doc_id, text, lang, source) rows."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "en", "site") for i, r in enumerate(rows)]
        rows = [(*r, None if r[1] is None else len(r[1])) for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make
