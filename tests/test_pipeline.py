"""Writing jobs: queued task files, stored pools, quarantine, fetching and the model."""

import os
import uuid
from exeledger.plans import classifier, jobs
from exeledger.sources.tables import read_table


def _dir(scratch, name):
    return f"{scratch}/{name}-{uuid.uuid4().hex[:8]}"


def test_model_is_kept_and_scores_repeat(spark, sf001, scratch):
    catalog = read_table(spark, sf001, "files_metadata")
    new = jobs.catalog_after_ingest(spark, sf001)
    model_dir = _dir(scratch, "model")
    first = classifier.train_and_score(catalog, new, model_dir)
    again = classifier.score(classifier.load(model_dir), new)
    a = {r.path: r.p_malicious for r in first.collect()}
    b = {r.path: r.p_malicious for r in again.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)
    assert all(0.0 <= v <= 1.0 for v in a.values())
