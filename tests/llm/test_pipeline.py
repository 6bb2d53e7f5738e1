import os

import corpus_pipeline


def test_all_stages(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    encoded = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in encoded.collect()}
    assert 0.3 * docs.count() < len(ids) == encoded.count() < docs.count()
    assert encoded.where("ids IS NULL OR decoded IS NULL").count() == 0


def test_filtering_stages_keep_the_columns(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables)
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= docs.count(), name
