"""Alignments and their counts equal a plain version; the texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from exeledger.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as bpe, open(f"{folder}/piece_bpe_32k.model", "rb") as pieces:
        return bpe.read(), pieces.read()


def plain(texts, files):
    """The rows of `alignment` without doc_id, by comparing all tokens of each text."""
    a_tokens, b_tokens = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_tokens.encode_special_tokens = True
    letters = token_alignment._byte_letters()
    rows, counts = [], Counter()
    for text in texts:
        a = a_tokens.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tokens.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a_tokens.id_to_token(i)) for i in a]
        names = [(i, b_tokens.id_to_piece(i)) for i in b]
        bytes_b = [bytes([int(n[3:5], 16)]) if b_tokens.is_byte(i) else n.replace("▁", " ").encode() for i, n in names]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        ends_a, ends_b = ([len(b"".join(t[: n + 1])) for n in range(len(t))] for t in (bytes_a, bytes_b))
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(tuple([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))))
            start = end
        links = [(i, j) for one, two in groups for i in one for j in two]
        counts.update(set(links))
        rows.append((a, b, groups, links))
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(most.get(i, 0), n)
    out = []
    for a, b, groups, links in rows:
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if a else ""
        best = sum(counts[link] == most[link[0]] for link in links)
        out.append((len(a), len(b), len(groups), len(links), best, sum(counts[link] for link in links), digest))
    return out


def test_equals_a_plain_version(spark, make_docs, odd_texts, files):
    rng = random.Random(4)
    words = "the fox isn't naïve; über 1234 x=[7] don't\n\n  indent\tEND 日本語 🙂 <s> <|endoftext|> <0x41> ﬁ Ａ".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(60)]
    texts += [t for t in odd_texts if len(t or "") < 1000] + ["▁", "a▁b", " lead", "trail ", "aaaaaaaaaaaa" * 9, " " * 70]
    expected = [(i, *row) for i, row in enumerate(plain(texts, files))]
    assert sum(bool(row[1]) for row in expected) > 60
    for frequent in (1 << 18, 20, 0):  # all pairs looked up, some, none
        got = token_alignment.alignment(make_docs(texts), *files, frequent=frequent)
        assert sorted(tuple(r) for r in got.collect()) == expected


def test_long_texts_repeated_rows_and_none(make_docs, odd_texts, files):
    rows = token_alignment.alignment(make_docs(odd_texts * 2, [None] * 2 * len(odd_texts)), *files).collect()
    assert len(rows) == 2 * len(odd_texts) and {r.doc_id for r in rows} == {None}
    assert max(r.n_groups for r in rows) >= 30_000
    assert token_alignment.alignment(make_docs([]), *files).collect() == []


def test_both_encoders_of_bytes_agree_on_plain_letters(files):
    tokens = token_alignment.Aligner(*files)
    for code in range(1, 0x250):
        c = chr(code)
        for text in (f"a{c}b {c} 1{c}2{c}{c} {c}x", f"{c}\n{c} \t{c}", f"'{c}s"):
            assert tokens.fast.encode_ordinary(text) == tokens.exact.encode(text, add_special_tokens=False).ids
