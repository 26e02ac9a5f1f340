"""A malicious-or-clean classifier over catalog metadata.

Trained with Spark ML on the catalog's own rows (label ``malicious_type``;
features image size, file type, architecture with null as its own value,
import and export counts; never the path), and used to score newly stored
rows. Training and scoring are distributed Spark ML stages; the fitted
pipeline can be saved to shared storage and loaded for later scoring runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _features(df: DataFrame) -> DataFrame:
    return df.select(
        "path",
        F.col("size").cast("double").alias("size"),
        F.coalesce(F.col("type"), F.lit("(null)")).alias("type_s"),
        F.coalesce(F.col("architecture"), F.lit("(null)")).alias("arch_s"),
        F.col("number_of_imports").cast("double").alias("imports"),
        F.col("number_of_exports").cast("double").alias("exports"),
        *([F.col("malicious_type")] if "malicious_type" in df.columns else []),
    )


def build_pipeline(seed: int = 11) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="malicious_type", outputCol="label", stringOrderType="alphabetAsc"),
            StringIndexer(inputCols=["type_s", "arch_s"], outputCols=["type_i", "arch_i"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_i", "arch_i"], outputCols=["type_v", "arch_v"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["size", "imports", "exports", "type_v", "arch_v"], outputCol="features"
            ),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
        ]
    )


def train(catalog: DataFrame, seed: int = 11) -> PipelineModel:
    """Fit on the catalog; 'clean' < 'malicious', so label 1.0 means malicious."""
    return build_pipeline(seed).fit(_features(catalog))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """path, p_malicious for every row of `rows` (catalog columns)."""
    feats = _features(rows)
    if "malicious_type" not in feats.columns:
        feats = feats.withColumn("malicious_type", F.lit("clean"))
    scored = model.transform(feats)
    return scored.select("path", vector_to_array("probability")[1].alias("p_malicious"))


def train_and_score(catalog: DataFrame, new_rows: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Train on `catalog`, optionally save to a new `model_dir`, and score `new_rows`."""
    model = train(catalog)
    if model_dir:
        model.write().save(model_dir)
    return score(model, new_rows)


def load(model_dir: str) -> PipelineModel:
    return PipelineModel.load(model_dir)
