"""Language mixtures: held-out accuracy, mixed texts and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from ridewell.llm.language import identify, identify_with_labels, learn, proportions


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify_with_labels(docs).join(docs.select("doc_id", "lang", "text"), "doc_id")
    scored = found.where("held_out AND lang IS NOT NULL AND lang_pred <> 'und' AND length(text) >= 40")
    right, total = scored.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert total > 20 and right / total > 0.97
    assert found.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_mixed_text_has_both_languages_in_proportion(documents):
    a, b = "the house by the river was old and quiet ", "das haus am fluss war alt und sehr ruhig "
    model = learn(documents([(i, t * 30, l, None) for i, (t, l) in enumerate([(a, "en"), (b, "de"), ("zzz xyx qqq ", "xx")])]))
    got = {r.doc_id: r for r in identify(documents([a * 20, b * 5 + a * 15, b]), model).collect()}
    assert got[0].languages == {"en": 1.0}
    assert set(got[1].languages) == {"en", "de"} and abs(got[1].languages["en"] - 0.75) < 0.05
    assert got[1].lang_pred == "en" and abs(got[1].score - got[1].languages["en"]) < 1e-12
    assert got[2].lang_pred == "de"


def test_proportions_raise_the_likelihood():
    scores = np.log(np.random.default_rng(1).random((40, 3)))
    every = np.ones((1, 3), bool)
    share, fit = proportions(scores, np.array([0]), every)
    assert abs(share.sum() - 1) < 1e-9
    assert fit[0] >= np.log(np.exp(scores).mean(axis=1)).sum()


def test_odd_rows_and_empty_tables(documents):
    rows = [(1, None, "en", None), (2, "", None, None), (3, "123 !?", "en", None), (None, "words", "en", "s"), (4, "é", None, None)]
    rows += [(5, "words " * 30_000, "en", None)] * 2
    docs = documents(rows).withColumnRenamed("source", "score")
    got = sorted(((r.doc_id, r.lang_pred, r.score) for r in identify_with_labels(docs).collect()), key=str)
    assert got == [(1, "und", 0), (2, "und", 0), (3, "und", 0), (4, "en", 1), (5, "en", 1), (5, "en", 1), (None, "en", 1)]
    assert identify_with_labels(documents([])).count() == 0
    unlabelled = identify_with_labels(documents([(1, "some words", None, None)])).first()
    assert (unlabelled.lang_pred, unlabelled.score) == ("und", 0)
