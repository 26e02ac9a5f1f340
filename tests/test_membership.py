from pyspark.sql import functions as F

from exeledger.operators import membership


def test_marks_all_that_are_wanted_and_few_others(spark):
    numbers = spark.range(40_000).select(F.xxhash64("id").alias("n"), "id")
    wanted = numbers.where("id % 40 = 0").select("n").unionByName(spark.sql("select cast(null as long) as n"))
    found = membership.marked(numbers, "n", wanted).groupBy((F.col("id") % 40 == 0).alias("is_in"), "__possible").count()
    counts = {(r["is_in"], r["__possible"]): r["count"] for r in found.collect()}
    assert counts[True, True] == 1000 and (True, False) not in counts and counts.get((False, True), 0) < 40
    assert membership.possibly_in(numbers, "n", wanted.limit(0)).count() == 0


def test_edges_of_the_bitmap(spark):
    last = membership.FILTER_BITS - 1
    rows = spark.createDataFrame([(n,) for n in (0, 63, 64, last, -1, 1, None)], "n long")
    wanted = rows.where("n != 1 and n >= 0")
    assert {r["n"] for r in membership.possibly_in(rows, "n", wanted).collect()} == {0, 63, 64, last, -1}
    marks = {r["n"]: r["__possible"] for r in membership.marked(rows, "n", wanted).collect()}
    assert marks[None] is False and marks[1] is False
