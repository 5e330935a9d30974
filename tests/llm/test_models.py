"""Scores of the learned models. All texts and labels are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tellerflow.llm import quality_model, toxicity

WORDS = "river stone walks quiet green letter under morning bright table seven window".split()


def labelled(spark, n=400, seed=1):
    """Clean prose, and every third text spoiled by an insult and shouting."""
    pick = random.Random(seed)
    rows = []
    for k in range(n):
        words = pick.choices(WORDS, k=pick.randrange(5, 60))
        if k % 3 == 0:
            words[2:3] = ["you", "blockhead,"]
            words = [w.upper() + "!!" if pick.random() < 0.5 else w for w in words]
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, spoiled int")


MODELS = [toxicity.score_texts, quality_model.score_texts]


@pytest.mark.parametrize("score", MODELS)
def test_held_out_texts_are_told_apart(spark, score):
    docs = labelled(spark)
    odd = [(9001, None, None), (9002, "", None), (9003, "x" * 300_000, None), (9004, "ein Wort", None), (9004, "ein Wort", None), (None, "no id", None)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    # a column of any name may come along, also ones that the models use inside
    docs = docs.selectExpr("*", "1 AS features", "2 AS prediction", "3 AS score", "4 AS label", "5 AS fits")
    got = score(docs, docs.where("doc_id % 4 != 1").select("doc_id", "spoiled"), "spoiled").collect()
    assert len(got) == docs.count()
    assert all(0 <= r.score <= 1 and (r.features, r.prediction, r.label, r.fits) == (1, 2, 4, 5) for r in got)
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 9000 and r.doc_id % 4 == 1]
    assert np.mean([r.predicted == r.spoiled for r in held_out]) > 0.95


@pytest.mark.parametrize("score", MODELS)
def test_few_or_no_labels(spark, score):
    docs = labelled(spark, 6)
    labels = docs.select("doc_id", "spoiled")
    for known in ("doc_id < 0", "spoiled = 0", "spoiled = 1", "doc_id < 3"):
        assert score(docs, labels.where(known), "spoiled").count() == 6
    assert {r.score for r in score(docs, labels.where("spoiled = 0"), "spoiled").collect()} == {0.0}
    assert score(docs.where("doc_id < 0"), labels, "spoiled").count() == 0


def test_additive_model_learns_an_interaction():
    """Neither feature says anything by itself; only together do they."""
    values = np.random.default_rng(3).random((4000, 3)).astype(np.float32)
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(values[:3000], labels[:3000], pairs=1)
    assert [key for key in model.tables if len(key) == 2] == [(0, 1)]
    assert np.mean((model.score(values[3000:]) > 0.5) == labels[3000:]) > 0.95
    one = model.score(values[:1])[0]
    total = model.intercept + sum(model.tables[key].ravel()[at[0]] for key, at in model.bins(values[:1]).items())
    assert one == pytest.approx(1 / (1 + np.exp(-total)))


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["a b c", None, "", "UP UP!! #x\nUP UP!! #x\n", "漢字 漢字", "\n\n", "word"]
    together = quality_model.features(pa.array(texts))
    for k, text in enumerate(texts):
        assert np.allclose(together[k], quality_model.features(pa.array([text], pa.string()))[0])
