import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from exeledger.llm import bpe, queries


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def check(got, texts, library):
    for row, text in zip(got, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row["ids"]), "<u4").tolist() == ids
        assert row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_equals_the_library(make_docs, odd_texts, library):
    rng = random.Random(3)
    letters = "abcdeinghtos'’éÉüΣ0 1²\n\t\x1c\x85-_.,!?中한́" + "thean" * 5
    texts = odd_texts + ["<|startoftext|>it's<|endoftext|> 'S don't", "aaaa aaaaaaa", "a" * 300]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(2000)]
    got = sorted(bpe.encoded(make_docs(texts), queries.tokenizer()).collect(), key=lambda r: r["doc_id"])
    check(got, texts, library)


def test_whole_documents(spark, sf001, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = bpe.encoded(docs, queries.tokenizer()).collect()
    check(got, [texts[r["doc_id"]] for r in got], library)


def test_no_rows(make_docs):
    assert bpe.encoded(make_docs([]), queries.tokenizer()).count() == 0
