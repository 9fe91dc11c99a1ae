import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def build(rows):
        full = [(r + (None, None))[:4] for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string").coalesce(2)
    return build
