import re
from collections import Counter

import numpy as np

from exeledger.llm import quality, quality_rules

COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_python(spark, sf001, make_docs, odd_texts):
    own = make_docs(odd_texts + ["a b c d e f g h " * 3, "a b c d e f g h i\nx\nx\n \n \na b c d e f g h"])
    for docs in (own, spark.read.parquet(f"{sf001}/documents.parquet"), make_docs([])):
        want = {r["doc_id"]: plain(r["text"]) for r in docs.collect()}
        got = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in quality_rules.with_statistics(docs).collect()}
        assert got == want


def test_rules_find_thresholds():
    rng = np.random.default_rng(4)
    values = rng.random((3000, len(quality_rules.FEATURES)))
    rejected = (values[:, 2] > 0.8) | (values[:, 4] > 0.5) & (values[:, 5] > 0.7)
    rules = quality_rules.covering_rules(values, rejected)
    covered = np.any([quality_rules._covers(r, values) for r in rules], axis=0)
    assert (covered & ~rejected).mean() < 0.01 and (covered & rejected).sum() > 0.9 * rejected.sum()


def test_verdicts_agree_with_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rules = quality_rules.learned(docs, labels)
    rows = quality_rules.decided(quality_rules.with_statistics(docs), rules).join(labels, "doc_id").collect()
    sound = [r for r in rows if r["quality"] == 1 and not r["base_failed"]]
    poor = [r for r in rows if r["quality"] == 0]
    assert sum(r["kept"] for r in sound) >= 0.99 * len(sound)
    assert sum(not r["kept"] for r in poor) >= 0.8 * len(poor)
    assert quality_rules.learned(docs, labels.limit(0)) == []


def test_a_repeated_id_counts_once(spark, make_docs, monkeypatch):
    docs = make_docs([f"text {i}" for i in range(300)] + ["good", "poor " * 30], ids=[1] * 300 + [2, 3])
    seen = []
    monkeypatch.setattr(quality_rules, "covering_rules", lambda values, rejected: seen.append(sorted(rejected)) or [])
    monkeypatch.setattr(quality, "fitted", lambda texts, grades: seen.append(sorted(grades)))
    quality_rules.learned(docs, spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "doc_id long, quality int"), rows=3)
    quality.trained(docs, spark.createDataFrame([(1, 2), (2, 2), (3, 0)], "doc_id long, grade int"), rows=3)
    assert seen == [[False, False, True], [0, 2, 2]]
