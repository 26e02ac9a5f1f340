import re

from exeledger.llm import licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label)
        for phrase, label in licenses.BASE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


def check(docs):
    texts = {}
    for r in docs.collect():
        texts.setdefault(r["doc_id"], []).append(plain(r["text"]))
    rows = licenses.scanned(docs).collect()
    for r in rows:
        got = tuple(r[c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels"))
        assert got in texts[r["doc_id"]]
        assert set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""}
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])
    return {r["doc_id"]: r for r in rows}


def test_every_place_is_found(make_docs, odd_texts):
    texts = odd_texts + [
        "MIT License. mit-license MITLicense",
        "CC-BY 4.0 cc by cc by",
        "Licensed under the Apache License, Version 2.0.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "the GNU Lesser General Public License, the GNU General Public License; version 3",
        "gnu gnu general public license license",
    ] + ["license " * 5000]
    found = check(make_docs(texts))
    n = len(odd_texts)
    assert found[n + 2]["labels"] == "apache,apache-2.0"
    assert found[n + 3]["labels"] == "mit"
    assert found[n + 4]["labels"] == "gpl,gpl-3.0,lgpl"


def test_whole_documents_and_no_rows(spark, sf001, make_docs):
    assert any(r["n_base"] for r in check(spark.read.parquet(f"{sf001}/documents.parquet")).values())
    assert check(make_docs([])) == {}
