import os

from pyspark.sql import functions as F

from cartwheel.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language.document_languages(spark, os.path.join(data_root, "sf0.01"))
    assert found.count() == docs.count()
    judged = found.where("held_out AND lang_pred <> 'und'").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert judged[0] > 0.9 and 0 <= judged[1] <= judged[2] <= 1


def test_odd_rows(spark):
    # Sentences made up for the test.
    rows = [("der hund und die katze", "de"), ("the dog and the cat", "en"), (None, "en"), ("the the", None)] * 3
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = language.train(labelled)
    assert model.languages == ["de", "en"]
    predict = language.predictor(spark, model)
    texts = [None, "", "123 ...", "THE CAT", "und die", "x", "é", "the dog " * 200_000]
    found = [r.p.lang for r in spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1).select("i", predict("text").alias("p")).orderBy("i").collect()]
    assert found[:5] == ["und", "und", "und", "en", "de"] and found[7] == "en"
    nothing = language.predictor(spark, language.train(labelled.limit(0)))
    assert {r.p.lang for r in labelled.select(nothing("text").alias("p")).collect()} == {"und"}
