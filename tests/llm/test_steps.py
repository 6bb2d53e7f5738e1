import time

from pyspark.sql import functions as F

from cartwheel.llm.steps import written_table


def _shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {n for n in names if n.startswith("shuffle_")}


def test_shuffle_files_go_with_their_step(spark):
    settings, before = spark.conf.getAll, _shuffle_files(spark)
    rows = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    table = written_table(rows)
    end = time.time() + 10
    while (left := _shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.1)
    assert not left
    assert spark.conf.getAll == settings
    assert sorted(table.collect()) == sorted(rows.collect())
