"""The operators applied to whole tables of a data folder, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exeledger.llm import (
    bpe,
    clustering,
    language,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    page_text,
    quality,
    quality_rules,
    token_alignment,
    vector_search,
)
from exeledger.session import saved
from exeledger.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors of highest inner product for every 50th vector."""
    vectors = saved(vector_search.quantised(_table(spark, data_dir, "embeddings"), "vec_id", "embedding"), "vectors")
    return vector_search.top_k(vectors.where("id % 50 = 0"), vectors, 5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by cyclic weights takes, in the order of the mix."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    queue = saved(mixing.measured(docs).drop("text"), "queue")
    return mixing.mix(queue, mixing.planned(queue)).select(
        "doc_id", mixing.words_of_document().alias("size"), "source_size", "target", "taken", "virtual_finish"
    ).orderBy("virtual_finish")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of tokens, and digests of the token ids and of the text they decode to."""
    encoded = bpe.encoded(_table(spark, data_dir, "documents"), tokenizer())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return _tokenizer_file(TOKENIZER_FILE).decode()


def _tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scanned(_table(spark, data_dir, "documents"))


def lines_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that repeat earlier ones: doc_id, n_lines, n_removed, text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.deduplicated(docs).select(
        "doc_id", F.col("__lines").alias("n_lines"), F.col("__removed").alias("n_removed"), "text"
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extracted(_table(spark, data_dir, "pages"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of quality rules learned from labels."""
    docs = _table(spark, data_dir, "documents")
    rules = quality_rules.learned(docs, _table(spark, data_dir, "labels"))
    return quality_rules.decided(quality_rules.with_statistics(docs), rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles, directly or through others."""
    groups = near_duplicates.grouped(_table(spark, data_dir, "documents"), width=4, percent=80)
    return groups.select(
        "doc.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("doc.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language.trained(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.predicted(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected grade of every document, its chance of the top grade and whether it is kept."""
    docs = _table(spark, data_dir, "documents")
    model = quality.trained(docs, quality.ratings_of(_table(spark, data_dir, "labels")))
    return docs.select("doc_id", quality.judged(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of 64 components in one of 40 clusters, found in 5 rounds."""
    vectors = clustering.whole_numbers(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", width=64)
    return clustering.clustered(vectors, k=40, rounds=5, seed=2).select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        clustering.digest(F.col("centroid")).alias("centroid_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product for every 20th vector."""
    vectors = neighbours.usable(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return neighbours.nearest(vectors.where("id % 20 = 0"), vectors, 20)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    byte_bpe, pieces = map(_tokenizer_file, ALIGNED_FILES)
    return token_alignment.alignment(_table(spark, data_dir, "documents"), byte_bpe.decode(), pieces)
