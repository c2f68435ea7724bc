"""Helpers that the corpus operators share."""
import os
import time

from pyspark.sql import functions as F

from logvista.llm import common


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def files():
        found = disk.getAllFiles()
        return {name for i in range(found.size()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    before = files()
    assert common.stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts").schema.names == ["k", "count"]
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.2)
    assert files() <= before


def test_tables_stored_meanwhile_are_deleted(spark):
    parts = [spark.range(5), spark.range(5, 9)]
    with common.stored_meanwhile(parts, "parts") as whole:
        path = os.path.dirname(whole.inputFiles()[0].removeprefix("file:").replace("///", "/"))
        assert whole.count() == 9 and os.path.exists(path)
    assert not os.path.exists(path) and os.path.exists(os.path.dirname(path))


def test_tables_stored_by_key_are_not_shuffled_again(spark):
    parts = [spark.range(5).withColumn("n", F.lit(1)), spark.range(5, 9).withColumn("n", F.lit(2))]
    kept = common.stored_by_key(parts, "id", "by-key")
    joined = spark.range(7).join(kept.hint("shuffle_hash"), "id", "left")
    assert sum(r.n for r in joined.collect()) == 9
    assert joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("Exchange") == 1
    assert not [t for t in spark.catalog.listTables() if "by_key" in t.name]
