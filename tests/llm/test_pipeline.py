"""The corpus pipeline over small tables with planted texts; all of them are made up."""

import random

import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "which of these seven planets has rings made of ice dust and rock fragments"


def tables(spark, folder, texts, labels, items):
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def stages(spark, folder, last):
    """Ids of the documents that are left after each stage up to ``last``."""
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:last]:
        docs = stage(spark, docs, folder)
        left[name] = {row.doc_id for row in docs.select("doc_id").collect()}
    return left


def test_each_stage_drops_what_was_planted_for_it(spark, scratch):
    texts, labels = [], []
    for i in range(400):
        text = prose(i, 60)
        if i % 5 == 0:
            text += random.Random(i).choice([" you blockheads", " what a blockhead", " utter nitwit"])
        elif i % 4 == 0:
            text = " ".join(word.upper() + "!!" for word in text.split())
        texts.append(text)
        labels.append((i, int(i % 5 == 0 or i % 4 != 0), int(i % 5 == 0)))
    good = [i for i in range(400) if i % 5 and i % 4]
    texts += [texts[good[3]], f"{prose(900, 30)} {ITEM} {prose(901, 30)}", "Yes.", f"{prose(902, 60)} yes {prose(903, 20)}"]
    tables(spark, scratch, texts, labels, [(1, ITEM), (2, "yes"), (3, None), (4, "")])

    left = stages(spark, scratch, 4)
    assert not left["toxicity"] & set(range(0, 400, 5)) and set(good) <= left["toxicity"]
    assert left["quality"] & set(range(400)) == set(good)
    assert left["near_duplicates"] == left["quality"] - {400}
    assert left["near_duplicates"] - left["decontamination"] <= {401, 402}
    assert not left["decontamination"] & {401, 402} and 403 in left["decontamination"]

    packed = {part.doc_id for row in corpus_pipeline.run(spark, scratch).collect() for part in row.parts}
    assert packed == left["decontamination"]


@pytest.mark.parametrize("texts", [ODD_TEXTS, []])
def test_odd_and_empty_tables_go_through(spark, scratch, texts):
    tables(spark, scratch, texts, [(i, 1, 0) for i in range(len(texts))], [(1, ITEM), (None, None)])
    assert bool(corpus_pipeline.run(spark, scratch).collect()) == bool(texts)
