"""All texts are made up; the insults are mild ones that the tests set among tree names."""

import os
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from texts import ODD, frame, prose

from cratedig.llm import queries, toxicity

INSULTS = ["idiot", "moron", "nitwit", "blockhead"]


def corpus(spark, n=240):
    draw = random.Random(4)
    texts = []
    for i in range(n):
        words = prose(i, 40).split()
        if i % 3 == 0:
            words[draw.randrange(40)] = draw.choice(INSULTS)
        texts.append(" ".join(words))
    return frame(spark, texts), spark.createDataFrame([(i + 1, int(i % 3 == 0)) for i in range(n)], "doc_id long, toxic int")


def kernel(a, b):
    """Shared subsequences of three letters, every shape and place of both words in turn."""
    def parts(word):
        letters, found = [0, *[ord(c) - 96 for c in word], 0], {}
        for i, j, k in combinations(range(len(letters)), 3):
            if k - i < toxicity.SPAN:
                key = letters[i], letters[j], letters[k]
                found[key] = found.get(key, 0) + toxicity.DECAY ** (k - i - 2)
        return found

    a, b = parts(a), parts(b)
    return sum(a[s] * b.get(s, 0) for s in a) / np.sqrt(sum(v * v for v in a.values()) * sum(v * v for v in b.values()))


def test_similarities_equal_the_kernel_word_by_word():
    marks = ["idiot", "moron", "nitwit", "nitwits", "elderberry", *["a" * n + "lder" for n in range(1, 20)]]
    others = ["idiots", "idxiot", "moon", "wit", "elder", "berry", "abababab", "aaaaaaa", "the", "x" * 24, *marks]
    rows, _ = toxicity.words(marks)
    landmarks = toxicity.Landmarks(rows)
    for other, got in zip(others, landmarks.best(others)):
        expected = np.array([kernel(other, mark) for mark in marks])
        assert np.allclose(got, np.where(expected >= toxicity.LEAST, expected, 0) ** toxicity.POWER, atol=1e-5), other


def test_words_drop_punctuation_and_join_spaced_letters():
    rows, text = toxicity.words(["an i.d-i,o*t", "i d i o t", "", "x" * 50, "ab"])
    assert text.tolist() == [0, 1, 3, 3, 3, 3]
    assert (rows[0] == rows[1]).all()
    assert (rows[2:] > 0).sum(axis=1).tolist() == [24, 24, 24, 14]


def test_insults_are_found_also_with_gaps_and_inserted_letters(spark):
    docs, labels = corpus(spark)
    model = toxicity.train(docs, labels)
    clean = prose(999, 60)
    tests = [*ODD, clean, f"{clean} idiot", f"IDIOT! {clean}", f"{clean} i d i o t {clean}", f"{clean} i.d.i.o.t", f"{clean} iddiot",
             f"{clean} " * 3000 + "moron " + f"{clean} " * 3000, f"{clean} block0head"]
    got = [r.score for r in frame(spark, tests).select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")).orderBy("doc_id").collect()]
    assert all(0 <= score < 0.5 for score in got[:len(ODD) + 1])
    assert all(0.5 <= score <= 1 for score in got[len(ODD) + 1:-1])
    assert got[-1] > 10 * got[len(ODD)]


def test_without_both_labels_nothing_is_toxic(spark):
    docs, labels = corpus(spark, 12)
    for some in (labels.filter("toxic = 0"), labels.filter("false"), labels.withColumn("toxic", F.lit(None).cast("int")),
                 labels.unionByName(labels.withColumn("toxic", 1 - F.col("toxic")))):
        model = toxicity.train(docs, some)
        assert docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).filter("s <> 0").count() == 0


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = queries.toxicity_scores(spark, folder)
    judged = rows.filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet").filter("toxic IS NOT NULL"), "doc_id")
    share = {r.toxic: r.share for r in judged.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert rows.count() == 10_000
    assert share[1] >= 0.8 and share[0] <= 0.03
