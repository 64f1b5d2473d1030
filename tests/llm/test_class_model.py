"""Classes of rare words and the two ways to look words up; all words are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from alpenglow.llm import class_model


@pytest.fixture(scope="module")
def corpus(table):
    """Texts in one of two languages that never mix, with far more words than the core holds."""
    draw = random.Random(21)
    words = {side: [f"{side}{i}" for i in range(2000)] for side in "ab"}
    weights = [1 / (i + 20) for i in range(2000)]
    rows = [(i, " ".join(draw.choices(words["ab"[i % 2]], weights, k=150))) for i in range(600)]
    rare = {side: words[side][1500:1540] for side in "ab"}
    mixed = [[rare["ab"[(i + k) % 2]][i] for i in range(40)] for k in (0, 1)]
    return table([*rows, (1000, " ".join(rare["a"])), (1001, " ".join(rare["b"])),
                  (1002, " ".join(mixed[0])), (1003, " ".join(mixed[1])), (1004, "never seen"), (1005, None)])


def scores(docs):
    found = class_model.score_texts(docs, F.col("doc_id") < 1000)
    return {r["doc_id"]: (r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in found.collect()}


def test_rare_words_have_classes_and_serve_as_context(corpus):
    found = scores(corpus)
    pure, mixed = (found[a][3] + found[a + 1][3] for a in (1000, 1002))
    assert pure > mixed + 10


def test_joined_words_score_like_those_looked_up(corpus, monkeypatch):
    expected = scores(corpus)
    monkeypatch.setattr(class_model, "LOOKUP", 100)
    found = scores(corpus)
    assert found.keys() == expected.keys()
    for i, row in expected.items():
        np.testing.assert_allclose(found[i], row, rtol=1e-9)


def test_without_training_texts_every_token_is_certain(table):
    found = class_model.score_texts(table([(1, "one two"), (2, None)]), F.lit(False)).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == {1: 3, 2: 1}
    assert all(abs(r["score"]) < 1e-9 and abs(r["base_score"]) < 1e-9 for r in found)
    assert class_model.score_texts(table([]), F.lit(True)).count() == 0
