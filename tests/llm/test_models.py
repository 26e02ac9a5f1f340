"""Held-out accuracy of the trained models, and what they say of odd texts."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from exeledger.llm import language, quality


def test_languages_of_held_out_documents(spark, sf001, make_docs, odd_texts):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = language.trained(docs.where(~held_out))
    right = docs.where(held_out).select((language.predicted(F.col("text"), model)["lang_pred"] == F.col("lang")).alias("r"))
    assert right.agg(F.avg(F.col("r").cast("int"))).first()[0] > 0.97

    odd = make_docs(odd_texts).select("text", language.predicted(F.col("text"), model).alias("p")).collect()
    for text, found in odd:
        assert (found["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= found["score"] <= 1
    assert language.trained(make_docs(odd_texts)).predict("text") == ("und", 0.0, False)


def test_quality_of_held_out_documents(spark, data_root, make_docs, odd_texts):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    ratings = quality.ratings_of(labels)
    model = quality.trained(docs, ratings.where("doc_id % 3 != 0"))
    held = docs.join(ratings.where("doc_id % 3 = 0"), "doc_id")
    rows = held.select("grade", quality.judged(F.col("text"), model)["kept"].alias("kept")).collect()
    sound, faulty = ([r["kept"] for r in rows if (r["grade"] == 2) == s] for s in (True, False))
    assert sum(sound) >= 0.99 * len(sound) and sum(faulty) <= 0.15 * len(faulty)

    odd = make_docs(odd_texts).select(quality.judged(F.col("text"), model).alias("q")).collect()
    assert all(0 <= r["q"]["top_chance"] <= 1 and 0 <= r["q"]["expected_grade"] <= 2 for r in odd)
    assert quality.trained(docs, ratings.limit(0)).judge("text") == (0.0, 1.0, True)


def test_copies_of_one_text_do_not_crowd_out_a_language(spark):
    # Made-up sentences; one of them fills most rows of its language.
    english = [(f"the {a} cat sat with the {b} dogs", "en") for a in range(8) for b in range(8)]
    german = [(f"die {a} katze lag bei den {b} hunden", "de") for a in range(8) for b in range(8)]
    rows = english + german + [("zzz qqq xxx", "en")] * 2000
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.trained(docs, rows_per_language=50)
    assert model.predict("the cat sat with the dogs")[0] == "en"
    assert model.predict("die katze lag bei den hunden")[0] == "de"


def test_training_takes_little_more_memory_than_its_texts():
    # Made-up features: the grade decides on a few, the others are chance.
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 3, 8000)
    texts = [np.unique(np.append(rng.integers(1000, quality.BUCKETS, 400), g)).astype("<u4") for g in grades]
    tracemalloc.start()
    model = quality.fitted(texts, grades)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(np.flatnonzero(model.weights)) >= {0, 2}
    assert peak < 2 * sum(t.nbytes for t in texts)
