"""Text quality by ordinal regression on graded ratings.

A grade is modelled as a cumulative link: one weight per hashed text feature is shared by all
grades, and ordered thresholds cut the weighted sum into grades. The model gives each text its
expected grade and the chance of reaching the highest one, by which texts are selected.
Features are the distinct words of a text, the distinct shapes of its tokens, and marks for
heavy repetition, each present or not, so a long text is judged by the same evidence as a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exeledger.llm.words import word_hashes

BUCKETS = 1 << 18
#: Rated documents that the model is trained on, at most.
TRAINING_ROWS = 20_000
#: How many standard deviations a feature's mean grade must lie off the mean to get a weight.
MIN_EVIDENCE = 5.0
#: Share of top-grade documents that selection may lose on documents not trained on.
MAX_LOSS = 0.001
JUDGED = "expected_grade double, top_chance double, kept boolean"

_LETTERS = bytes(c if 48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_SHAPES = bytes(
    b"0"[0] if 48 <= c <= 57 else b"u"[0] if 65 <= c <= 90 else b"a"[0] if 97 <= c <= 122 or c >= 128 else c
    for c in range(256)
)


def feature_buckets(text: str | None) -> np.ndarray:
    """The distinct feature buckets of a whole text, none if it is null or has no word."""
    data = (text or "").encode("utf-8", "surrogatepass")
    shapes = np.frombuffer(data.translate(_SHAPES), np.uint8)
    # One letter stands for a run of its kind.
    shapes = shapes[np.concatenate(([True], shapes[1:] != shapes[:-1]))] if len(shapes) else shapes
    tokens = word_hashes(text)
    if not len(tokens):
        return np.empty(0, np.int64)
    distinct = len(np.unique(tokens)) / len(tokens)
    in_a_row = (tokens[1:] == tokens[:-1]).mean() if len(tokens) > 1 else 0.0
    marks = [f"distinct {min(9, int(distinct * 10))}" * (len(tokens) >= 20), f"in a row {int(in_a_row * 10)}"]
    return np.unique(np.concatenate([
        word_hashes(data.translate(_LETTERS).decode("utf-8", "surrogatepass")) % np.uint64(BUCKETS),
        (word_hashes(shapes.tobytes().decode("ascii")) ^ np.uint64(0x5555)) % np.uint64(BUCKETS),
        np.concatenate([word_hashes(m.replace(" ", "\x00")) for m in marks]) % np.uint64(BUCKETS),
    ]).astype(np.int64))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; empty if nothing was rated
    least_chance: float = 0.0

    def judge(self, text: str | None) -> tuple[float, float, bool]:
        """Expected grade, chance of the top grade and whether the text is selected."""
        if not len(self.thresholds):
            return 0.0, 1.0, True
        above = _sigmoid(self.weights[feature_buckets(text)].sum() - self.thresholds)
        return float(above.sum()), float(above[-1]), bool(above[-1] >= self.least_chance)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def with_one_text(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """`sample` (doc_id and other columns) with a text of each document, where there is one.

    If rows with different texts share an id, the text of least hash stands for it, so no id can
    make the result larger than `sample`.
    """
    others = [c for c in sample.columns if c != "doc_id"]
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("doc_id", *others)
    return texts.agg(F.min(F.struct(F.xxhash64("text"), "text")).alias("least")).select("doc_id", "least.text", *others)


def trained(docs: DataFrame, ratings: DataFrame, rows: int = TRAINING_ROWS) -> GradeModel:
    """Train on the whole texts of at most `rows` rated documents (doc_id, grade from 0 up).

    They are chosen by a hash of their id. Of several ratings the lowest counts. Without ratings
    every text is kept.
    """
    sample = (
        ratings.where("doc_id is not null and grade is not null")
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = [feature_buckets(t).astype("<u4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "buckets": buckets})

    found = (
        with_one_text(docs, sample)
        .select("text", F.col("grade").cast("int").alias("grade"))
        .mapInPandas(features, "grade int, buckets binary")
    )
    # Copies of one text are one piece of evidence; of contradicting grades the lowest counts.
    texts = dict(sorted(((bytes(r["buckets"]), r["grade"]) for r in found.collect()), reverse=True))
    return fitted([np.frombuffer(b, "<u4") for b in texts], np.array([*texts.values()], int))


def fitted(texts: list[np.ndarray], grades: np.ndarray) -> GradeModel:
    """Fit shared weights and ordered thresholds to the distinct feature buckets of graded texts."""
    levels = np.arange(1, grades.max(initial=0) + 1)
    if not len(levels) or (grades == grades[0]).all():
        return GradeModel(np.zeros(BUCKETS), np.empty(0))
    order = np.random.default_rng(0).permutation(len(texts))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    graded = grades[train]

    # Words seen by chance in a few good or bad texts say nothing; only telling features get a weight.
    # Texts are counted one by one, as all their features at once take much memory.
    seen, total = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS)
    for i in train:
        seen[texts[i]] += 1
        total[texts[i]] += grades[i]
    evidence = np.abs(total - seen * graded.mean()) / np.sqrt(np.maximum(seen, 1)) / max(graded.std(), 1e-9)
    telling = evidence >= MIN_EVIDENCE
    kept = [texts[i][telling[texts[i]]] for i in train]
    row = np.repeat(np.arange(len(train)), [len(t) for t in kept])
    column = np.concatenate(kept).astype(np.int64)

    reached = graded[:, None] >= levels
    weights = np.zeros(BUCKETS)
    thresholds = np.log((1 - reached.mean(axis=0) + 1e-3) / (reached.mean(axis=0) + 1e-3))
    # Steps adapt to each feature's own past slopes, as features differ widely in frequency.
    slopes, threshold_slopes = np.full(BUCKETS, 1e-8), np.full(len(levels), 1e-8)
    for _ in range(300):
        score = np.bincount(row, weights[column], minlength=len(train))
        miss = reached - _sigmoid(score[:, None] - thresholds)
        slope = np.bincount(column, miss.sum(axis=1)[row], minlength=BUCKETS) / len(train) - 1e-4 * weights
        slopes += slope**2
        weights += 0.3 * slope / np.sqrt(slopes)
        slope = miss.mean(axis=0)
        threshold_slopes += slope**2
        thresholds = np.maximum.accumulate(thresholds - 0.3 * slope / np.sqrt(threshold_slopes))
    model = GradeModel(weights, thresholds)
    top = [i for i in held if grades[i] == levels[-1]]
    if top:
        chances = [_sigmoid(weights[texts[i]].sum() - thresholds)[-1] for i in top]
        model.least_chance = float(np.quantile(chances, MAX_LOSS))
    return model


def judged(text: Column, model: GradeModel) -> Column:
    """expected_grade, top_chance and kept of every whole text; null and empty texts are judged by their lack of words."""

    @F.pandas_udf(JUDGED)
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.judge(t) for t in texts], columns=["expected_grade", "top_chance", "kept"])

    return judge(text)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from labels (doc_id, quality, toxic): 2 is sound, 1 has one fault, 0 is both poor and toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.coalesce("toxic", F.lit(0))).alias("grade"))
