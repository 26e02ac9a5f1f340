"""Language identification with averaged embeddings of hashed subwords and a linear softmax.

A text's subwords are all runs of three and four bytes, lower-cased. Their embeddings are averaged
and a linear layer scores the languages. As both steps are linear, prediction looks up each
subword's scores directly. The model is trained by stochastic gradient descent on a bounded
sample; its certainty is calibrated, and the least certainty to accept is set, on a part of the
sample that isn't trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exeledger.llm.words import TO_LOWER

BUCKETS = 1 << 15
DIMENSIONS = 16
#: Labelled documents of each language that are used, at most.
ROWS_PER_LANGUAGE = 1000
#: Least accuracy of accepted predictions that the rejection threshold aims for.
ACCEPTED_ACCURACY = 0.995
UNDETERMINED = "und"
PREDICTED = "lang_pred string, score double, accepted boolean"
_CHUNK = 1 << 20


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of the subwords of `text`, in pieces of bounded size."""
    data = f" {text} ".encode("utf-8", "surrogatepass").translate(TO_LOWER)
    for at in range(0, len(data), _CHUNK):
        codes = np.frombuffer(data[at : at + _CHUNK + 3], np.uint8).astype(np.uint32)
        three = codes[:-2] * np.uint32(0x01000193) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
        four = three[:-1] * np.uint32(0x9E3779B1) ^ codes[3:] * np.uint32(0x27D4EB2F)
        # The highest bits depend on all bytes.
        yield np.concatenate([three, four * np.uint32(0x165667B1)]) >> np.uint32(32 - 15)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # of each subword bucket for each language
    bias: np.ndarray
    sharpness: float
    least_certainty: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated certainty and whether it is accepted; `und` for a text without a letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subwords(text):
            total += self.scores[buckets].sum(axis=0, dtype=float)
            n += len(buckets)
        certainty = _softmax((total / n + self.bias) * self.sharpness)
        best = int(certainty.argmax())
        return self.languages[best], float(certainty[best]), bool(certainty[best] >= self.least_certainty)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def trained(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Train on `text` and `lang` of at most `rows_per_language` documents of each language.

    They are the different texts of least hash, so copies count once. Without labelled text the model
    knows no language and finds every text undetermined.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [np.unique(np.concatenate([*subwords(t)]), return_counts=True) for t in batch["text"]]
            yield pd.DataFrame({
                "lang": batch["lang"],
                "buckets": [b.astype("<u2").tobytes() for b, _ in pairs],
                "counts": [(c / c.sum()).astype("<f4").tobytes() for _, c in pairs],
            })

    labelled = docs.where("text is not null and lang is not null").select(
        "lang", "text", F.xxhash64("text").alias("hash")
    )
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()
    if not sizes:
        return _fit([])
    # Hashes are spread evenly, so about twice the wanted texts lie below a language's bound and
    # only those are moved.
    bounds = F.create_map(*[
        F.lit(value)
        for r in sizes
        for value in (r["lang"], min(2**63 - 1, 2 * rows_per_language * 2**64 // max(1, r["texts"]) - 2**63))
    ])
    ranked = (
        labelled.where(F.col("hash") <= bounds[F.col("lang")])
        .dropDuplicates(["lang", "hash"])
        .withColumn("place", F.expr("row_number() over (partition by lang order by hash)"))
    )
    rows = ranked.where(F.col("place") <= rows_per_language).mapInPandas(
        count, "lang string, buckets binary, counts binary"
    ).collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["buckets"]), bytes(r["counts"])))
    return _fit(rows)


def _fit(rows: list) -> LanguageModel:
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    random = np.random.default_rng(0)
    truth = np.array([languages.index(r["lang"]) for r in rows])
    texts = [(np.frombuffer(r["buckets"], "<u2"), np.frombuffer(r["counts"], "<f4")) for r in rows]
    order = random.permutation(len(rows))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype("f4")
    layer, bias = np.zeros((DIMENSIONS, len(languages)), "f4"), np.zeros(len(languages), "f4")
    for epoch in range(10):
        rate = 10.0 * (1 - epoch / 10)
        for i in random.permutation(train):
            buckets, share = texts[i]
            mean = share @ embeddings[buckets]
            wrong = _softmax(mean @ layer + bias)
            wrong[truth[i]] -= 1
            pull = layer @ wrong
            layer -= rate * 0.1 * np.outer(mean, wrong)
            bias -= 0.01 * wrong
            embeddings[buckets] -= rate * np.outer(share, pull)
    model = LanguageModel(languages, embeddings @ layer, bias, 1.0, 0.0)
    if len(held):
        scores = np.array([texts[i][1] @ model.scores[texts[i][0]] + bias for i in held])
        _calibrate(model, scores, truth[held])
    return model


def _calibrate(model: LanguageModel, scores: np.ndarray, truth: np.ndarray) -> None:
    """Set the sharpness under which held-out labels are likeliest, then the least certainty to accept."""

    def surprise(sharpness: float) -> float:
        return -np.log(_softmax(scores * sharpness)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.sharpness = float(min(np.geomspace(0.1, 10, 41), key=surprise))
    certainty = _softmax(scores * model.sharpness)
    right = certainty.argmax(axis=1) == truth
    order = np.argsort(-certainty.max(axis=1), kind="stable")
    accurate = np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= ACCEPTED_ACCURACY
    last = np.flatnonzero(accurate).max(initial=-1)
    model.least_certainty = 0.0 if last == len(order) - 1 else float(certainty.max(axis=1)[order[max(last, 0)]])


def predicted(text: Column, model: LanguageModel) -> Column:
    """lang_pred, score and accepted of every whole text; `und`, 0 and false without a letter."""

    @F.pandas_udf(PREDICTED)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    return predict(text)
