import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with a column whose name clashes with internal ones."""

    def build(rows, source="s"):
        data = [(i, text, "en", source, len(text or ""), 1) for i, text in rows]
        return spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long, key int")

    return build
