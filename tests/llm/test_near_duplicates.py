import random
from collections import defaultdict

from exeledger.llm import line_dedup, near_duplicates

WIDTH = 4


def plain(rows):
    """Groups by comparing all pairs: doc_id to size and smallest doc_id."""
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        last = max(1, len(words) - WIDTH + 1) if words else 0
        sets[i] = {tuple(words[n : n + WIDTH]) for n in range(last)}
    holds, group = defaultdict(list), {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sorted(sets):
        common = defaultdict(int)
        for s in sets[i]:
            for j in holds[s]:
                common[j] += 1
            holds[s].append(i)
        for j, n in common.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def check(docs):
    want = plain([(r["doc_id"], r["text"]) for r in docs.collect()])
    rows = near_duplicates.grouped(docs, WIDTH).collect()
    got = {r["doc"]["doc_id"]: (r["n_shingles"], r["first"]["doc_id"]) for r in rows}
    assert len(rows) == docs.count() and got == want
    return got


def test_whole_documents(spark, sf001):
    got = check(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert any(i != first for i, (_, first) in got.items())


def test_chains_short_texts_and_copies(make_docs):
    rng = random.Random(5)
    text, texts = [f"w{i}" for i in range(60)], ["a b", "A  b", "a b c d e", "a b c d e f", None, "", " "]
    for _ in range(150):
        text = list(text)
        text[rng.randrange(60)] = f"v{rng.randrange(1000)}"
        texts += [" ".join(text)] * rng.randint(1, 3)
    for size in range(5, 40):
        words = [f"{size}x{i}" for i in range(size)]
        texts += [" ".join(words), " ".join(words[1:]), " ".join(words[:-2])]
    check(make_docs(texts))


def test_one_document_of_each_group_stays(make_docs, odd_texts):
    texts = odd_texts + ["p q r s t u v w x y z " * 3] * 50
    docs = make_docs(texts, ids=[None, *range(1, len(texts))])
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(odd_texts) + 1
    assert near_duplicates.without_near_duplicates(make_docs([])).count() == 0


def test_one_of_repeated_rows_stays(make_docs):
    copy, again = "p q r s t u v w x y z", "a text that was delivered again under its id"
    docs = make_docs([copy, copy, copy, again, again, None, None, None, None, " "], ids=[None, None, None, 4, 4, 5, 5, None, None, None])
    for kept in (near_duplicates.without_near_duplicates(docs), line_dedup.deduplicated(docs)):
        rows = sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())
        assert rows == [(0, ""), (0, ""), (0, " "), (0, copy), (4, again), (5, "")]
