import random

from pyspark.sql import functions as F

from exeledger.llm import mixing


def mixed(docs):
    queue = mixing.measured(docs)
    return mixing.mix(queue, mixing.planned(queue)).withColumn("words", mixing.words_of_document())


def plain_targets(sizes):
    """Shares by weight 1, 2, 3 repeating; what exceeds three times a size goes to the others."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, budget = set(), sum(sizes.values())
    while True:
        rest = budget - sum(3 * sizes[s] for s in full)
        free = sum(w for s, w in weight.items() if s not in full)
        above = {s for s in order if s not in full and rest * weight[s] / free > 3 * sizes[s]}
        if not above:
            return {s: 3 * sizes[s] if s in full else rest * weight[s] / free for s in order}
        full |= above


def test_sources_reach_their_targets(make_docs):
    rng = random.Random(2)
    sources = [rng.choice(["b", "a", "é", "Z", None, "a", "a", "a"]) for _ in range(400)] + ["tiny"]
    texts = ["w " * rng.randint(0, 60) for _ in range(400)] + ["one two"]
    rows = mixed(make_docs(texts, sources=sources)).collect()
    sizes = {}
    for s, t in zip(sources, texts):
        sizes[s] = sizes.get(s, 0) + len(t.split())
    want = plain_targets(sizes)
    for source, target in want.items():
        own = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in own} == {sizes[source]}
        assert all(abs(r["target"] - target) < 1e-6 * target + 1e-9 for r in own)
        assert abs(sum(r["taken"] for r in own) - target) <= 1
        assert all(0 <= r["taken"] <= 3 * r["words"] for r in own)


def test_odd_texts_and_empty_tables(make_docs, odd_texts):
    rows = mixed(make_docs(odd_texts * 2, ids=[1, None] * len(odd_texts))).collect()
    assert len(rows) == 2 * len(odd_texts)
    assert sum(r["taken"] for r in rows) == sum(r["words"] for r in rows)
    assert mixed(make_docs([])).count() == 0


def test_documents_repeat_as_often_as_taken(make_docs):
    docs = make_docs(["w " * 10] * 40 + ["w " * 10] * 40, sources=["a"] * 40 + ["b"] * 40)
    out = mixing.mixed_documents(docs)
    counts = dict(map(tuple, out.groupBy("source").agg(F.count("*")).collect()))
    assert out.columns == docs.columns
    assert abs(counts["a"] - 80 / 3) <= 1 and abs(counts["b"] - 160 / 3) <= 1


def test_columns_of_documents_keep_their_values(make_docs):
    names = ("target", "taken", "source_size", "virtual_finish")
    docs = make_docs(["a few words here"] * 5).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for row in mixing.mixed_documents(docs).collect():
        assert [row[n] for n in names] == [f"{n}{row.doc_id}" for n in names]
