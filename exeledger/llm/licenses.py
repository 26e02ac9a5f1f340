"""Find licence notices with a positional index of rare words.

Words are weighted by how rare they are over all documents, and each notice is indexed by the
rarest word of its key phrase and that word's place. A text is read once: an indexed word tells
where a notice would begin, its key phrase is compared there word by word, and the share of the
notice's weight that stands around it is its score.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCANNED = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long,"
    " base_labels string, labels string, score double"
)

#: Phrases whose every place is counted.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, wording and key phrase of common notices.
NOTICES = (
    ("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc0", "released under cc0 1 0 universal", "cc0 1 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose",
     "permission to use copy modify and or distribute"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
)

#: Share of a notice's weight that has to stand in the text.
MIN_SCORE = 0.7

# ASCII letters and digits, lower-cased, and all other bytes from 0x80 make up words.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class Notice(NamedTuple):
    label: str
    words: list[bytes]
    key: list[bytes]
    base: bool


def notices() -> list[Notice]:
    base = [Notice(label, words_of(p), words_of(p), True) for p, label in BASE_PHRASES.items()]
    return base + [Notice(label, words_of(text), words_of(key), False) for label, text, key in NOTICES]


def document_frequencies(docs: DataFrame, words: frozenset[bytes]) -> tuple[int, dict[bytes, int]]:
    """The number of documents, and of those that hold each of `words`. One row a word reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(words.intersection(words_of(text)))
                found[b""] += 1
        yield pd.DataFrame({"word": [*found], "n": [*found.values()]}).astype({"n": "int64"})

    counts = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(word): n for word, n in counts.collect()}
    return found.pop(b"", 0), found


class NoticeIndex:
    """Postings of the notices' words: which notice holds a word, at which place, and the word's weight."""

    def __init__(self, known: list[Notice], n_docs: int, frequencies: dict[bytes, int]):
        self.notices = known
        self.weight = {
            w: math.log(1 + n_docs / (1 + frequencies.get(w, 0))) + 1e-6 for notice in known for w in notice.words
        }
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.totals = [sum(self.weight[w] for w in notice.words) for notice in known]
        self.key_at = [self._find(notice.words, notice.key) for notice in known]
        for number, notice in enumerate(known):
            # The rarest word of the key phrase finds every place where the phrase can stand.
            rarest = max(range(len(notice.key)), key=lambda i: self.weight[notice.key[i]])
            self.postings[notice.key[rarest]].append((number, self.key_at[number] + rarest))

    @staticmethod
    def _find(words: list[bytes], phrase: list[bytes]) -> int:
        return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)

    def matches(self, words: list[bytes]) -> Iterator[tuple[Notice, int, float]]:
        """Notice, place of its key phrase and the share of its weight that stands around it, for every place."""
        if self.postings.keys().isdisjoint(words):
            return
        for place, word in enumerate(words):
            for number, at in self.postings.get(word, ()):
                notice, begin = self.notices[number], place - at
                key = begin + self.key_at[number]
                if key < 0 or words[key : key + len(notice.key)] != notice.key:
                    continue
                there = sum(
                    self.weight[w]
                    for i, w in enumerate(notice.words)
                    if 0 <= begin + i < len(words) and words[begin + i] == w
                )
                yield notice, key, there / self.totals[number]


def scanned(docs: DataFrame) -> DataFrame:
    """One row per document: its words, the places and labels of base phrases, all labels and the best score.

    A null or empty text has no words, no labels and score 0. Rows are independent of each other
    but for the word weights, which come from all documents.
    """
    known = notices()
    n_docs, frequencies = document_frequencies(docs, frozenset(w for n in known for w in n.words))
    index = NoticeIndex(known, n_docs, frequencies)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_scan(words_of(text), index) for text in batch["text"]]
            out = pd.DataFrame(rows, columns=_COLUMNS)
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(scan, SCANNED)


_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def _scan(words: list[bytes], index: NoticeIndex) -> tuple:
    found = [m for m in index.matches(words) if m[2] >= MIN_SCORE]
    places = [place for notice, place, _ in found if notice.base]
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted({n.label for n, _, _ in found if n.base})),
        ",".join(sorted({n.label for n, _, _ in found})),
        min(1.0, max((score for _, _, score in found), default=0.0)),
    )
