"""Small documents with everything that tables can hold: the texts are made up for the tests."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, id string, target string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds `documents` with extra columns whose names the operators use themselves."""

    def make(texts, ids=None, sources=None, langs=None):
        n = len(texts)
        ids, sources, langs = ids or range(n), sources or ["a"] * n, langs or [None] * n
        rows = [(i, t, la, s, len(t or ""), 7, "x", None) for i, t, la, s in zip(ids, texts, langs, sources)]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", " \n\t ", "One", "***", "\x00 \x1c", "Ünïcode ΣΑΣ 日本語", "word " * 30_000, "x" * 200_000]


@pytest.fixture
def uncoalesced(spark):
    """Keeps small shuffles apart in all their partitions, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)
