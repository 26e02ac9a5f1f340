"""BPE encoding and decoding with a word-level tokenizer file, sharing the work of common prefixes.

A word's encoding is known from the last token of each of its prefixes: going back from the
end by the length of the last token reaches a prefix whose encoding is the rest. Distinct words
are visited in the depth-first order of their trie, so a prefix that many words share is worked
out once. A token can stand last if the token before it and itself stay apart under the merges.

The tokenizer file is read where the job is set up and sent to the tasks with the function.
Its rules for letter case and for cutting text into words are applied by the `tokenizers` library,
once for every distinct piece of text between white space; the merges are applied here.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

ENCODED = "doc_id long, n_tokens long, ids binary, decoded string"
CACHED_PIECES = 400_000
GROUP_CHARS = 1 << 20

# Python's str.split() also cuts at these, which the tokenizer takes as symbols.
_NOT_SPACE = re.compile(r"[\x1c-\x1f]")


class WordBpe:
    """Encodes texts to token ids and decodes them, equal to the `tokenizers` library."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.rank = dict.fromkeys(self.tokens, -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (self.vocab[left], self.vocab[right]), self.vocab[left + right]
            self.merges[pair], self.rank[whole], self.halves[whole] = rank, rank, pair
        rules = Tokenizer.from_str(tokenizer_json)
        self.normalise, self.split_words = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        # For printable ASCII, Python's own patterns say the same and are faster.
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.ascii_words = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")).findall
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.stay_apart = lru_cache(1 << 18)(self._stay_apart)
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """True if BPE leaves these tokens side by side.

        The merges that made them are undone, the latest first. If a merge across the border
        ranks before the one just undone, BPE would have made it instead. Of equal merges the
        leftmost comes first.
        """
        before = float("inf")
        while True:
            if self.merges.get((left, right), before) < before:
                return False
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.halves[left][1]
            elif self.rank[right] >= 0:
                before, right = self.rank[right] + 0.5, self.halves[right][0]
            else:
                return True

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Packed token ids of distinct words, given in byte letters."""
        found, previous, vocab, stay_apart = {}, "", self.vocab, self.stay_apart
        last: list[int] = []  # the last token of each prefix of the word at hand, and where it begins
        begin: list[int] = []
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            size = len(word)
            del last[min(shared, size - 1) :], begin[min(shared, size - 1) :]
            for end in range(len(last) + 1, size + 1):
                mark = self.end if end == size else ""
                for start in range(end - 1, -1, -1):
                    token = vocab.get(word[start:end] + mark)
                    if token is not None and (not start or stay_apart(last[start - 1], token)):
                        break
                last.append(token)
                begin.append(start)
            ids, at = [], size
            while at:
                ids.append(last[at - 1])
                at = begin[at - 1]
            del last[-1], begin[-1]  # it holds the end mark, which no longer word shares
            found[word], previous = self._packed(ids[::-1]), word
        return found

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _split_piece(self, piece: str) -> list[str | int]:
        """Words in byte letters, and special tokens as ids, of a piece without white space."""
        parts: list[str | int] = []
        for part in self.cut.split(piece) if self.cut else [piece]:
            if part in self.special:
                parts.append(self.special[part])
            elif part.isascii() and part.isprintable():
                parts += self.ascii_words(part.lower())
            else:
                parts += [word for word, _ in self.split_words(self.normalise(part))]
        return parts

    def _learn(self, pieces: list[str]) -> None:
        """Encode distinct pieces and keep their ids."""
        split = [self._split_piece(p) for p in pieces]
        new = {w for words in split for w in words if isinstance(w, str)}.difference(self.words)
        self.words |= self.encode_words(new)
        for piece, words in zip(pieces, split):
            self.pieces[piece] = b"".join(self.words[w] if isinstance(w, str) else self._packed([w]) for w in words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        split = [regex.split(r"\p{White_Space}+", t) if _NOT_SPACE.search(t) else t.split() for t in texts]
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
            self.words.clear()
        self._learn(list(set().union(*split).difference(self.pieces)))
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' texts joined by spaces, special ones included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(1)
def _encoder(tokenizer_json: str) -> WordBpe:
    """One per Python worker, so that words met in earlier partitions are known."""
    return WordBpe(tokenizer_json)


def encoded(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every whole text of `docs` and decode the ids again: doc_id, n_tokens, ids, decoded.

    `ids` holds little-endian unsigned 32-bit integers. A null or empty text has no tokens and
    decodes to an empty text. Rows are independent: repeated rows give repeated results, and
    other columns take no part.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _encoder(tokenizer_json)
        for batch in batches:
            texts = batch["text"].fillna("")
            group = texts.str.len().cumsum() // GROUP_CHARS
            for _, part in texts.groupby(group):
                ids = bpe.encode(part.tolist())
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].loc[part.index],
                    "n_tokens": [len(i) // 4 for i in ids],
                    "ids": ids,
                    "decoded": [bpe.decode(i) for i in ids],
                })

    return docs.select("doc_id", "text").mapInPandas(encode, ENCODED)
