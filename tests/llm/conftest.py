import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; ids count from 0 unless given as (id, text, source)."""

    def build(rows):
        full = [(r if isinstance(r, tuple) else (i, r, "web")) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in full], "doc_id long, text string, lang string, source string, n_chars long")

    return build
