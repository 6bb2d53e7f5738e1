"""Intermediate results as tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cartwheel.warehouse import shared_folder

_SETTINGS = {
    # Shuffle files go when a step is written; otherwise they pile up until the driver happens to collect its garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python functions take texts in small pieces anyway; larger batches only fill the executors' memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def written_table(rows: DataFrame) -> DataFrame:
    """``rows``, written as Parquet and read again.

    Later steps survive lost executors without repeating earlier ones, and Spark
    knows the size of what it reads when it chooses a join.  The result may be
    read at any later time, so the table stays until the folder is cleaned.
    """
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/cartwheel/step-{uuid.uuid4().hex}"
    before = {name: spark.conf.get(name, None) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        rows.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.schema(rows.schema).parquet(path)
