"""All stages together, over small tables, and the queries that apply operators to them."""

import corpus_pipeline
from exeledger.llm import queries


def test_stages_run_one_after_the_other(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
    # Good documents are kept, repeated ones aren't, and sources are mixed to three times their size at most.
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = {r.doc_id for r in rows}
    assert sum(labels.get(i) == 1 for i in kept) > 0.4 * sum(labels.values())
    assert len({r.decoded for r in rows}) == len(kept)
    assert max(sum(r.doc_id == i for r in rows) for i in list(kept)[:50]) <= 3
    assert all(r.n_tokens == len(r.ids) // 4 for r in rows)


def test_columns_of_the_queries(spark, data_root):
    """Each query keeps the names and types its readers rely on, and one row for each input row."""
    folder = f"{data_root}/odd"
    documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    groups = queries.near_duplicate_groups(spark, folder)
    assert groups.dtypes == [("doc_id", "bigint"), ("n_shingles", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
    rows = groups.collect()
    assert len(rows) == documents and all(r.kept == (r.doc_id == r.component_id) for r in rows)
    tokens = queries.aligned_tokens(spark, folder)
    assert tokens.columns[:4] == ["doc_id", "n_a", "n_b", "n_groups"] and tokens.count() == documents
    clusters = queries.vector_clusters(spark, folder)
    assert [t for _, t in clusters.dtypes] == ["bigint", "int", "bigint", "bigint", "bigint", "string"]
    rows = clusters.collect()
    assert sum(r.distance for r in rows) == rows[0].inertia and len({r.vec_id for r in rows}) == len(rows)
    nearest = queries.nearest_neighbours(spark, folder).collect()
    assert {r.query_id % 20 for r in nearest} == {0} and max(r["rank"] for r in nearest) == 20
