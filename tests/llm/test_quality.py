"""The classifier on texts made up for the test."""

import random

from pyspark.sql import functions as F

from revline.llm import quality


def made_up(rng, good):
    words = ["".join(rng.choices("abdefghilmnorstu", k=rng.randint(2, 8))) for _ in range(rng.randint(8, 80))]
    return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(k, made_up(rng, k % 3 > 0), int(k % 3 > 0), "x") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int, quality string").repartition(4)
    labels = docs.where("doc_id < 400").select("doc_id", F.col("truth").alias("quality"))
    odd = spark.createDataFrame([(None, 1), (5000, None), (6000, 0)], "doc_id long, quality int")
    model = quality.fit(docs, labels.unionByName(odd))
    tested = docs.where("doc_id >= 400").select("truth", quality.score(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.7) == r.truth for r in tested) >= 0.97 * len(tested)
    texts = spark.createDataFrame([(None,), ("",), (" \n",), ("word " * 300_000,)], "text string")
    scores = [r[0] for r in texts.select(quality.score(F.col("text"), model)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality.score(docs.text, model)).first()[0] == 0.5
