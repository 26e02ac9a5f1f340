"""Quality rules learned as a decision list over text statistics.

The statistics are column expressions. Rules are learned by sequential covering: one rule at a
time is grown, threshold by threshold, until it covers only rejected documents of a growing part
of the labelled rows, then pruned on the rest; what it covers is set aside and the next rule is
grown. The list becomes one conditional column, so all documents are judged by Spark alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exeledger.llm.quality import with_one_text
from exeledger.llm.words import let, list_words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Labelled documents that rules are learned from, at most.
TRAINING_ROWS = 20_000
#: Least share of rejected documents among those that a rule covers, and least number covered.
MIN_PRECISION = 0.97
MIN_COVERED = 5

FEATURES = ("n_words", "word_length", "symbols_per_word", "duplicate_lines", "repeated_words", "capital_letters")


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text; a null text has no words.

    n_words; word_chars: code points in words; n_symbols: characters of #*$%&|<>; n_dup_lines:
    lines with a word that equal an earlier line; n_repeat_words: words in windows of 8 words
    found twice or more in the text; n_capitals: letters A-Z.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return docs.select(
        "doc_id",
        let(list_words(text), of_words).alias("of_words"),
        let(lines, lambda of: F.size(of) - F.size(F.array_distinct(of))).cast("long").alias("n_dup_lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    ).select("doc_id", "of_words.*", "n_symbols", "n_dup_lines", "n_capitals")


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """How many words stand in a window of `width` words that occurs twice or more."""

    def hashes(of: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(of) - width + 1)
        windows = F.transform(starts, lambda i: F.xxhash64(F.slice(of, i, width)))
        return F.when(F.size(of) >= width, windows).otherwise(F.array().cast("array<long>"))

    def covered(windows: Column) -> Column:
        # Only texts that repeat a window are sorted.
        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeats, let(_repeated_places(windows), _union_length(width))).otherwise(0)

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), hashes), covered)


def _repeated_places(windows: Column) -> Column:
    """The places, in order, of windows whose hash occurs again: neighbours once sorted by hash."""

    def equal_neighbours(by_hash: Column) -> Column:
        def place(x: Column, n: Column) -> Column:
            before = F.when(n > 0, F.get(by_hash, n - 1)["hash"] == x["hash"])
            after = F.get(by_hash, n + 1)["hash"] == x["hash"]
            return F.when(F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False)), x["place"])

        return F.array_compact(F.transform(by_hash, place))

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    return F.sort_array(let(F.sort_array(placed), equal_neighbours))


def _union_length(width: int):
    """The number of words under windows that begin at the given places."""

    def length(places: Column) -> Column:
        steps = F.transform(
            places, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(places, i + 1) - p, F.lit(width)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return length


def features() -> dict[str, Column]:
    """What rules test, from the statistics."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines": F.col("n_dup_lines").cast("double"),
        "repeated_words": F.col("n_repeat_words") / words,
        "capital_letters": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
    }


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = list[Condition]


def learned(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules for rejecting documents from labels (doc_id, quality: 0 is rejected).

    At most `rows` labelled documents are used, chosen by a hash of their id. Contradicting labels
    of a document count as rejected. Without labels there are no rules.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    stats = with_statistics(with_one_text(docs, sample).withColumn("doc_id", F.struct("doc_id", "quality")))
    found = stats.select(F.col("doc_id.quality").alias("quality"), *[c.alias(n) for n, c in features().items()])
    rows_found = found.orderBy(*found.columns).collect()
    if not rows_found:
        return []
    table = np.array([[float(x) for x in row] for row in rows_found])
    order = np.random.default_rng(0).permutation(len(table))
    return covering_rules(table[order, 1:], table[order, 0] == 0)


def covering_rules(values: np.ndarray, rejected: np.ndarray) -> list[Rule]:
    """Sequential covering over rows of feature `values`."""
    growing = np.arange(len(values)) % 3 > 0
    left, rules = np.ones(len(values), bool), []
    while True:
        rule = _grown(values[left & growing], rejected[left & growing])
        rule = _pruned(rule, values[left & ~growing], rejected[left & ~growing])
        covered = left & _covers(rule, values)
        if not rule or covered.sum() < MIN_COVERED or rejected[covered].mean() < MIN_PRECISION:
            return rules
        rules.append(rule)
        left &= ~covered


def _covers(rule: Rule, values: np.ndarray) -> np.ndarray:
    covered = np.ones(len(values), bool)
    for feature, above, threshold in rule:
        covered &= (values[:, FEATURES.index(feature)] > threshold) == above
    return covered


def _grown(values: np.ndarray, rejected: np.ndarray) -> Rule:
    """Add the condition of the highest information gain until no kept document is covered."""
    rule: Rule = []
    while rejected.any() and not rejected.all():
        before, best = np.log2(rejected.mean()), (0.0, None)
        for number, feature in enumerate(FEATURES):
            column = values[:, number]
            for threshold in np.unique(np.quantile(column, np.linspace(0, 1, 65)[:-1])):
                for above in (True, False):
                    hit = (column > threshold) == above
                    good = rejected[hit].sum()
                    if good and (gain := good * (np.log2(good / hit.sum()) - before)) > best[0]:
                        best = gain, Condition(feature, above, float(threshold))
        if best[1] is None:
            break
        rule.append(best[1])
        hit = _covers(rule[-1:], values)
        values, rejected = values[hit], rejected[hit]
    return rule


def _pruned(rule: Rule, values: np.ndarray, rejected: np.ndarray) -> Rule:
    """The beginning of `rule` that tells rejected from kept best on rows it wasn't grown on."""

    def worth(length: int) -> tuple[float, int]:
        hit = rejected[_covers(rule[:length], values)]
        return ((2 * hit.sum() - len(hit)) / len(hit) if len(hit) else -1.0), -length

    return rule[: max(range(1, len(rule) + 1), key=worth)] if rule else rule


def decided(stats: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed, the number of the first rule that holds (null if none) and kept."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    first = F.lit(None).cast("int")
    for number, rule in reversed([*enumerate(rules, 1)]):
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.column()
        first = F.when(holds, number).otherwise(first)
    return stats.withColumns({"base_failed": base_failed, "rule": first}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )
