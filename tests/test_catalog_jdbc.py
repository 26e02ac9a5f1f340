"""The catalog in an in-process Derby database: create once, insert only new paths."""

import uuid

import pytest

from exeledger.plans import jobs
from exeledger.sources import catalog_jdbc
from exeledger.sources.tables import read_table

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture
def db():
    # An in-memory database that only this test process can see.
    return f"jdbc:derby:memory:cat{uuid.uuid4().hex[:8]};create=true"


def test_create_append_and_replay(spark, sf001, db):
    assert catalog_jdbc.create_catalog_jdbc(spark, db, "files_metadata", DRIVER)
    assert not catalog_jdbc.create_catalog_jdbc(spark, db, "files_metadata", DRIVER)
    existing = read_table(spark, sf001, "files_metadata").where("architecture is not null")
    assert catalog_jdbc.append_new_jdbc(spark, existing, db, "files_metadata", DRIVER) == existing.count()
    staged = jobs.catalog_after_ingest(spark, sf001)
    added = catalog_jdbc.append_new_jdbc(spark, staged, db, "files_metadata", DRIVER)
    assert added == staged.join(existing.select("path"), "path", "left_anti").count()
    # Replaying the same stage adds nothing.
    assert catalog_jdbc.append_new_jdbc(spark, staged, db, "files_metadata", DRIVER) == 0
    table = catalog_jdbc.read_catalog_jdbc(spark, db, "files_metadata", DRIVER, partitions=4)
    assert table.count() == existing.count() + added
    assert table.select("path").distinct().count() == table.count()
    # A filter on path is answered by the database.
    one = existing.first().path
    filtered = table.where(f"path = '{one}'")
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(filtered._jdf.queryExecution(), "formatted")
    assert "*EQUALTO(PATH," in plan.upper()
    assert table.where(f"path = '{one}'").count() == 1
