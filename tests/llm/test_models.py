"""Quality and toxicity on held-out documents; the field's marginals against enumeration."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from rxshortage.llm import additive_model, quality, toxicity
from rxshortage.llm.chain_crf import marginals


def _held_out_accuracy(scores, labels, label, threshold):
    rows = scores.join(labels, "doc_id").select("score", label).collect()
    return np.mean([(r["score"] >= threshold) == bool(r[label]) for r in rows])


def _tables(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    return read("documents"), read("labels")


def test_quality_of_unseen_documents(spark, data_root, odd_documents, no_documents):
    docs, labels = _tables(spark, data_root)
    unseen = F.col("doc_id") % 3 == 1
    model = quality.fit_quality(docs, labels.where(~unseen))
    assert _held_out_accuracy(quality.score_quality(docs, model), labels.where(unseen), "quality", 0.5) > 0.95
    scored = quality.score_quality(odd_documents, model)
    assert scored.where("score between 0 and 1").count() == odd_documents.count()
    assert quality.keep_good(odd_documents, model, threshold=0.0).exceptAll(odd_documents).isEmpty()
    assert quality.score_quality(no_documents, model).count() == 0
    nothing = quality.fit_quality(docs, labels.where(F.lit(False)))
    assert quality.score_quality(odd_documents, nothing).select("score").distinct().collect() == [(0.5,)]


def test_pairs_of_features_learn_what_single_ones_cannot():
    draw = np.random.default_rng(0)
    features = draw.random((4000, 3))
    labels = (features[:, 0] > 0.5) != (features[:, 1] > 0.5)
    model = additive_model.fit(features[:3000], labels[:3000])
    assert ((model.scores(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_toxicity_of_unseen_documents(spark, data_root, no_documents):
    docs, labels = _tables(spark, data_root)
    unseen = F.col("doc_id") % 4 == 2
    model = toxicity.fit_toxicity(docs, labels.where(~unseen))
    assert _held_out_accuracy(toxicity.score_toxicity(docs, model), labels.where(unseen), "toxic", 0.3) > 0.9
    assert toxicity.score_toxicity(no_documents, model).count() == 0


def test_toxic_spans(spark, odd_documents):
    # Made-up labelled texts: one invented insult among plain words.
    plain = ["morning", "river", "table", "window", "garden", "letter", "music", "paper", "stone", "cloud"]
    draw = np.random.default_rng(1)
    texts = [" ".join(draw.choice(plain, 30)) for _ in range(300)]
    toxic = [i % 5 == 0 for i in range(300)]
    texts = [t.replace(" ", " Grumbelkopf, ", 2) if bad else t for t, bad in zip(texts, toxic)]
    model = toxicity.fit_tokens(texts, toxic)
    rows = spark.createDataFrame([(1, "A garden, you GRUMBELKOPF! Music."), (2, "garden music"), (3, None),
                                   (4, "İİ garden İ, GRUMBELKOPF")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(rows, model).collect()}
    assert [tuple(s) for s in found[1]["spans"]] == [(14, 25)] and found[1]["score"] > 0.5
    assert [tuple(s) for s in found[4]["spans"]] == [(13, 24)]  # lower case makes the letters before it longer
    assert found[2]["score"] < 0.3 and found[3]["score"] == 0 and found[2]["spans"] == found[3]["spans"] == []
    assert toxicity.score_toxicity(odd_documents, model).where("score >= 0.3").count() == 0


def test_marginals_match_enumeration():
    draw = np.random.default_rng(5)
    u, moves, start = draw.normal(0, 2, 13), draw.normal(0, 1.5, (2, 2)), 0.4
    expected = []
    for own in np.split(u, [6, 7]):
        weight = np.zeros((len(own), 2))
        for tags in product((0, 1), repeat=len(own)):
            w = np.exp(start * tags[0] + np.dot(own, tags) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
            for i, t in enumerate(tags):
                weight[i, t] += w
        expected += (weight[:, 1] / weight.sum(axis=1)).tolist()
    for width in (3, 512):
        assert np.allclose(marginals(u, np.array([6, 0, 1, 6]), moves, start, width), expected)
