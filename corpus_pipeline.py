"""Prepare a corpus for training: select, remove repeated lines and documents, mix sources, encode.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before it kept.
All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exeledger.llm import bpe, line_dedup, mixing, near_duplicates, quality, queries
from exeledger.llm.words import WORD
from exeledger.session import saved
from exeledger.sources.tables import table_path


def select_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that likely have the highest grade, by a model trained on the labelled ones."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = quality.trained(docs, quality.ratings_of(labels))
    return docs.where(quality.judged(F.col("text"), model)["kept"])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones; documents of which no word is left go."""
    left = line_dedup.deduplicated(docs)
    return left.where((F.col("__removed") == 0) | F.col("text").rlike(WORD)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, ids and the decoded text."""
    return bpe.encoded(docs, queries.tokenizer())


STAGES = [
    ("quality", select_by_quality),
    ("lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`, storing what each one keeps for the next."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
