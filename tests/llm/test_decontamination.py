"""Benchmark overlap against comparing every window with every place."""

import re

import pyarrow.parquet as pq

from fuelstar.llm import decontamination
from fuelstar.llm.decontamination import benchmark_overlap, build_index, drop_contaminated
from tests.llm.rows import ODD_TEXTS, documents, prose


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_overlap(text, items, size):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for i in range(max(len(item) - size + 1, 1) if item else 0):
            window = item[i : i + size]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item_id)
    return len(own), len(hit), sorted(found)


ITEMS = [(1, prose(100, 30)), (2, "short item"), (3, None), (4, ""), (5, prose(101, 10)), (6, prose(100, 30)), (7, "Two, WORDS!")]


def test_overlap_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_CHARS", 200)  # several passes
    quoted = prose(100, 30).split()
    texts = [
        *ODD_TEXTS,
        prose(7, 40) + " " + " ".join(quoted[3:20]) + ". " + prose(8, 10) + " a Short, item",
        prose(101, 10).upper() + " " + " ".join(quoted[:9]),
        " ".join(quoted[:5]),
        " ".join(quoted[5:15]),
    ]
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = {row.doc_id: row for row in benchmark_overlap(documents(spark, texts), items, 10).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == plain_overlap(text, ITEMS, 10), i


def test_proximity_allows_some_extra_words(spark):
    item = prose(100, 12).split()
    loose = " ".join(item[:6] + ["inserted"] + item[6:])
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    row = benchmark_overlap(documents(spark, [loose]), items, 10, slop=2).first()
    assert (row["items"], row.near_items) == ([], [1])


def test_words_of_the_text_before_hide_no_match(spark):
    passage = "alpha bravo charlie delta echo foxtrot golf hotel india juliet"
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    texts = ["some alpha", passage, "alpha some", passage, "some bravo", passage]
    got = benchmark_overlap(documents(spark, texts).coalesce(1), items, 10, slop=2).collect()
    found = {row.doc_id: (row.n_hit, row["items"], row.near_items) for row in got}
    assert found == {i: (10, [1], [1]) if i % 2 else (0, [], []) for i in range(6)}


def test_only_texts_with_benchmark_passages_go(spark):
    docs = documents(spark, [prose(100, 30), None, prose(9, 30), prose(9, 30)])
    items = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2, 3]


def test_index_is_stored_in_small_portions(spark):
    numbers = "array_join(sequence(id * 300000, id * 300000 + 299999), ' ') as text"
    index = build_index(spark.range(8).coalesce(1).selectExpr("id as doc_id", numbers))
    stored = [pq.read_metadata(file.removeprefix("file://")) for file in index.inputFiles()]
    sizes = [file.row_group(i).total_byte_size for file in stored for i in range(file.num_row_groups)]
    assert sum(sizes) > 24 << 20 and max(sizes) < 16 << 20


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(documents(spark, []), items).count() == 0
    assert [row.n_hit for row in benchmark_overlap(documents(spark, ["some text"]), items).collect()] == [0]
