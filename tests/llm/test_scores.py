"""Learned scores: accuracy on held-out rows, and defined results for odd ones."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelstar.llm.language_model import RARE, _shapes, count_words, log_probabilities, pseudo_likelihood, train_model
from fuelstar.llm.quality import fit_quality, quality
from fuelstar.llm.toxicity import NEIGHBOURS, fit_nearest_examples, toxicity
from fuelstar.llm.words import code_of
from tests.llm.rows import ODD_TEXTS, documents, prose

LABELS = "doc_id long, toxic int, quality int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: every fifth insults, every fourth is shouted junk."""
    texts, labels = [], []
    for i in range(400):
        text = prose(i, 60)
        if i % 5 == 0:
            text += random.Random(i).choice([" you blockheads", " what a blockhead", " utter nitwit"])
        if i % 4 == 0:
            text = " ".join(word.upper() + "!!" for word in text.split())
        texts.append(text)
        labels.append((i, int(i % 5 == 0), int(i % 4 != 0)))
    labels += [(0, None, None), (9999, 1, 1)]
    return documents(spark, texts), spark.createDataFrame(labels, LABELS)


def scored(docs, column):
    return {row.doc_id: row.value for row in docs.select("doc_id", column.alias("value")).collect()}


def fluency(docs, trained_on):
    counts = count_words(trained_on)
    return {row.doc_id: row for row in pseudo_likelihood(docs, train_model(trained_on, counts), counts).collect()}


def test_toxicity_finds_unseen_insulting_texts(spark, corpus):
    docs, labels = corpus
    model = fit_nearest_examples(docs, labels.where("doc_id % 3 <> 1"))
    got = scored(docs, toxicity(F.col("text"), model, spark))
    for i in range(1, 400, 3):
        assert (got[i]["score"] >= 0.7) == (i % 5 == 0), i
    assert all(near["label"] == 1 for near in got[10]["evidence"]) and got[10]["evidence"]


def test_block_search_equals_full_comparison(spark, corpus):
    docs, labels = corpus
    model = fit_nearest_examples(docs, labels)
    vectors = model.vectors(np.random.default_rng(1).integers(0, 3, (50, len(model.terms))))
    every = np.zeros((50, len(model.ids)))
    for i, (terms, weights) in enumerate(model.blocks):
        every[:, i * 64 : i * 64 + weights.shape[1]] = vectors[:, terms] @ weights
    _, cosines = model.neighbours(vectors, NEIGHBOURS)
    assert np.allclose(cosines, -np.sort(-every, axis=1)[:, :NEIGHBOURS])


def test_quality_finds_unseen_junk(spark, corpus):
    docs, labels = corpus
    got = scored(docs, quality(F.col("text"), fit_quality(docs, labels.where("doc_id % 3 <> 1")), spark))
    wrong = [i for i in range(1, 400, 3) if (got[i] >= 0.5) != (i % 4 != 0)]
    assert not wrong


def test_scores_do_not_depend_on_neighbouring_rows(spark, corpus):
    docs, labels = corpus
    column = quality(F.col("text"), fit_quality(docs, labels), spark)
    together, alone = scored(docs, column), scored(docs.where("doc_id = 7"), column)
    assert together[7] == pytest.approx(alone[7], abs=1e-6)


def test_pseudo_likelihood_prefers_fluent_order(spark):
    line = "the old river runs under the stone bridge and into the quiet harbor"
    docs = documents(spark, [" ".join([line] * 200) for _ in range(300)])
    shuffled = line.split()
    random.Random(1).shuffle(shuffled)
    got = fluency(documents(spark, [line, " ".join(shuffled), None, ""]), docs)
    assert got[0]["log_prob"] > got[1]["log_prob"] + 5
    assert (got[2]["n_tokens"], got[2]["log_prob"]) == (got[3]["n_tokens"], got[3]["log_prob"]) == (0, 0)


def test_rare_words_have_their_own_probability(spark):
    group = [word for word in (f"word{i}" for i in range(2000)) if code_of(word) % RARE == 5]
    common = " ".join(f"common{i}" for i in range(250))
    docs = documents(spark, [" ".join([common] * 50), " ".join([group[0]] * 40 + [group[1]]), group[0], group[1], "unseen"])
    got = fluency(docs, docs)
    assert got[2].log_prob - got[3].log_prob == pytest.approx(np.log(41 / 2), abs=1e-4)


def test_log_probabilities_equal_a_plain_computation():
    tokens, random = 23, np.random.default_rng(4)
    w = {name: random.normal(0, 1, shape) for name, shape in _shapes(tokens).items()}
    padded = np.concatenate([[0, 0], random.integers(0, tokens, 40), [0, 0]])
    got = log_probabilities(w, padded, np.arange(2, 42))
    size = w["word_prior"].shape[1]
    for place in range(2, 42):
        around = [w["inner"][i][padded[place + off]] for i, off in enumerate((-2, -1, 1, 2))]
        hidden = np.tanh(w["shift"] + np.sum(around, axis=0))
        kinds = np.exp(hidden @ w["class"] + w["class_prior"])
        every = [
            kinds[t // size] / kinds.sum() * np.exp(hidden @ w["word"][t // size] + w["word_prior"][t // size])[t % size]
            / np.exp(hidden @ w["word"][t // size] + w["word_prior"][t // size]).sum()
            for t in range(w["word_prior"].size)
        ]
        assert sum(every) == pytest.approx(1)
        assert got[place - 2] == pytest.approx(np.log(every[padded[place]]))


def test_vocabulary_grows_with_the_words(spark):
    few, many = (documents(spark, [" ".join(f"word{i}" for i in range(n))]) for n in (1000, 30_000))
    few, many = (len(train_model(docs, count_words(docs)).words) for docs in (few, many))
    assert 100 < few < many


@pytest.mark.parametrize("texts", [ODD_TEXTS, []])
def test_odd_and_empty_tables(spark, texts):
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(len(texts))], LABELS)
    for labelled in (labels, labels.limit(0)):
        toxic = scored(docs, toxicity(F.col("text"), fit_nearest_examples(docs, labelled), spark))
        good = scored(docs, quality(F.col("text"), fit_quality(docs, labelled), spark))
        assert len(toxic) == len(good) == len(texts)
        assert all(0 <= toxic[i]["score"] <= 1 and 0 <= good[i] <= 1 for i in toxic)
    fluent = fluency(docs, docs)
    assert len(fluent) == len(texts)
    assert all(np.isfinite(value["log_prob"]) for value in fluent.values())
