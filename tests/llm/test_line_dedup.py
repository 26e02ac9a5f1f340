import random

from pyspark.sql import functions as F

import corpus_pipeline
from exeledger.llm import line_dedup


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(texts, edits):
    """For each text, the places of lines that aren't the first of their group."""
    lines = [(d, p, line.strip(" ").lower()) for d, t in enumerate(texts) for p, line in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if len(x[2]) >= line_dedup.MIN_CHARS]
    group = list(range(len(lines)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (_, _, a) in enumerate(lines):
        for j, (_, _, b) in enumerate(lines[:i]):
            v, w = a.split(), b.split()
            by_word = min(len(v), len(w)) // line_dedup.WORDS_PER_EDIT
            near = abs(len(a) - len(b)) <= edits and distance(a, b) <= edits
            if root(i) != root(j) and (near or by_word and abs(len(v) - len(w)) <= by_word and distance(v, w) <= by_word):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return {(d, p) for i, (d, p, _) in enumerate(lines) if root(i) != i}


def test_groups_equal_all_pairs(make_docs):
    rng = random.Random(6)
    base = ["".join(rng.choice("abcdef gh") for _ in range(rng.randint(31, 45))).strip() + "." for _ in range(12)]

    def edited(line):
        line = list(line)
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(line))
            line[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
        return "".join(line)

    texts = ["\n".join(edited(rng.choice(base)) for _ in range(rng.randint(1, 5))) for _ in range(60)]
    for edits in (1, 2):
        found = line_dedup.repeated_lines(make_docs(texts), edits).collect()
        assert {(r["doc"]["doc_id"], p) for r in found for p in r["places"]} == plain(texts, edits)


def test_long_lines_may_differ_in_a_tenth_of_their_words(make_docs):
    rng = random.Random(7)
    texts = []
    for size in (9, 10, 19, 20, 29, 30, 39, 40, 41, 55, 120):
        line = [f"word{rng.randrange(500)}" for _ in range(size)]
        for extra in (0, 0, 1):
            other = list(line)
            for at in rng.sample(range(size), size // 10 + extra):
                other[at : at + rng.choice((0, 1, 1))] = rng.choice(([], ["2031"], ["new"]))
            texts.append(" ".join(other))
        texts.append(" ".join(line))
    found = line_dedup.repeated_lines(make_docs(texts)).collect()
    want = plain(texts, 1)
    assert len(want) > 15 and {(r["doc"]["doc_id"], p) for r in found for p in r["places"]} == want


def test_long_lines_meet_by_few_hashes(spark):
    """Made-up lines and copies with as many edits as are allowed share a hash, with or without common phrases."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefghijklmnoprstuwy") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    rows = []
    for size in [*range(10, 60), *range(100, 200, 2)] * 4:
        line = [rng.choice(vocabulary) for _ in range(size)]
        other = list(line)
        for at in rng.sample(range(size), size // 10):
            other[at : at + rng.choice((1, 1, 1, 0))] = [rng.choice(vocabulary)]
        rows.append((" ".join(line), rng.choice((" ", "  ", "\t")).join(other)))
    docs = spark.createDataFrame(rows, "a string, b string")
    common = [r[0] for r in docs.select(F.explode(line_dedup._phrases(F.col("a")))).limit(500).collect()]
    for phrases in ((), common):
        a, b = (line_dedup.line_hashes(F.col(i), 1, phrases) for i in "ab")
        found = docs.select("a", F.size(a).alias("n"), F.arrays_overlap(a, b).alias("met")).collect()
        assert all(r.met for r in found)
        long = [r for r in found if r.a.count(" ") >= 99]
        assert phrases or sum(r.n for r in long) < 0.2 * sum(r.a.count(" ") for r in long)


def test_texts_keep_their_other_lines(make_docs, odd_texts):
    notice = "All rights to this made-up line are reserved"
    texts = [f"First\n{notice}\n\nmore of this text that stands here alone", f"  {notice.upper()}! \nthe last one of these lines is new", f"{notice}\nok"]
    docs = make_docs(texts + odd_texts)
    rows = {r["doc_id"]: r for r in line_dedup.deduplicated(docs).collect()}
    assert rows[0]["text"] == texts[0]
    assert rows[1]["text"] == "the last one of these lines is new"
    assert rows[2]["text"] == "ok" and rows[2]["__removed"] == 1
    assert [rows[i + 3]["text"] for i in range(len(odd_texts))] == odd_texts
    assert line_dedup.deduplicated(make_docs([])).count() == 0


def test_documents_with_a_word_left_stay(spark, make_docs):
    shared = "this made-up line stands in every one of the documents"
    docs = make_docs([shared, f"{shared}\nif x:\n  y()", f"{shared}\n \n", "", None])
    left = corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()
    assert {r["doc_id"]: r["text"] for r in left} == {0: shared, 1: "if x:\n  y()", 3: "", 4: None}


def test_short_lines_go_if_many_documents_hold_them(make_docs):
    # Made-up documents: a notice in all of them, a refrain in one, a heading and a phrase in some.
    texts = [f"Summary\n{'She said no.' if i < 4 else 'x'}\nEntry {i}\nAll rights reserved." for i in range(8)]
    texts.append("\n".join(["La la la la"] * 9))
    rows = {r["doc_id"]: r["text"] for r in line_dedup.deduplicated(make_docs(texts), short_documents=5).collect()}
    assert rows == {i: t if i in (0, 8) else t.removesuffix("\nAll rights reserved.") for i, t in enumerate(texts)}


def test_texts_are_split_once_for_places_and_once_to_compare(make_docs, monkeypatch):
    calls, split = [], line_dedup._lines
    monkeypatch.setattr(line_dedup, "_lines", lambda *a: calls.append(a) or split(*a))
    assert line_dedup.repeated_lines(make_docs(["this made-up line stands in both documents"] * 2)).count() == 1
    assert len(calls) == 2
