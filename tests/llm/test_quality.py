import re
from math import comb

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import quality

# Texts made up for the test.
TEXTS = [
    None,
    "",
    " \n\t",
    "a b c a b c",
    "a b a b a b a",
    "one line\none line\n\n \n \none line \nx",
    "é ü z # $5 <b> \x0b q\x85r",
    "same same same same",
    "😀 a😀b 😀",
    "word " * 3000,
]


def _plain(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(windows) < 100 else set(range(len(found)))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_python(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").select("doc_id", quality.measure("text").alias("m")).collect()
    assert {r.doc_id: tuple(r.m) for r in rows} == {i: _plain(t) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("n, k, p", [(50, 3, 0.1), (500, 2, 0.005), (1000, 9, 0.005), (1000, 0, 0.005), (20, 19, 0.5), (400, 30, 0.05), (5, 5, 0.1)])
def test_binomial_tail(n, k, p):
    exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    assert quality.binomial_tail(k, n, p) == pytest.approx(exact, rel=1e-9)


def test_cutoffs_need_evidence_and_gain():
    cutoffs = [0.4, 0.3, 0.2]
    assert quality.choose_cutoff(10, [0, 0, 0], [5, 6, 7], cutoffs, 0.01, 0.01) is None
    assert quality.choose_cutoff(5000, [0, 1, 400], [5, 60, 700], cutoffs, 0.01, 0.01) == 0.3
    assert quality.choose_cutoff(5000, [0, 1, 2], [0, 0, 0], cutoffs, 0.01, 0.01) is None


def _corpus(spark):
    # Good documents are made-up prose; bad ones are full of symbols.
    good = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("w"), F.hash(F.col("id"), i).cast("string"))))
    text = F.when(F.col("id") % 10 == 0, F.regexp_replace(good, "w", "#%")).otherwise(good)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") % 3 > 0, "en").alias("lang"), F.lit(1).alias("m"), F.lit("x").alias("row"))
    return docs, docs.where("doc_id < 5000").select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))


def test_learned_cutoffs_reject_bad_and_spare_good(spark):
    docs, labels = _corpus(spark)
    judged = quality.judge(docs, labels).collect()
    assert len(judged) == 6000
    assert {r.doc_id for r in judged if not r.kept} == set(range(0, 6000, 10))
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in judged if r.kept}


def test_without_labels_or_documents(spark):
    docs, labels = _corpus(spark)
    assert quality.judge(docs, labels.limit(0)).where("kept").count() == 6000
    assert quality.judge(docs.limit(0), labels).count() == 0
    assert quality.keep_good(docs.limit(0), labels.limit(0)).count() == 0


def test_texts_are_measured_once_and_stay_where_they_are(spark, capsys):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    quality.keep_good(docs, labels).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange hashpartitioning" not in plan
