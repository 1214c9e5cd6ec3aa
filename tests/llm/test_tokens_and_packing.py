"""Token counts against the tokenizer library, and packing as an exact round trip."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuelstar.llm.packing import pack_sequences, pack_sizes, sequence_cost
from fuelstar.llm.token_counts import default_tokenizer, longest_prefix, prefix_token_counts, token_count
from tests.llm.rows import ODD_TEXTS, documents

# Made up to be hard to split: control strings, white space of all kinds, contractions, long runs.
PARTS = [" ", "  ", "\n", "\t", "　", "\x1c", "a", "the", "'s", "'re", "12", "!", "é", "中", "<|endoftext|>", "<|", "|>", "x" * 40]


def test_every_prefix_has_the_library_count(spark):
    pick = random.Random(4)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(1, 20))) for _ in range(200)]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    for row in prefix_token_counts(documents(spark, texts), default_tokenizer()).collect():
        text = texts[row.doc_id]
        assert row.prefix_tokens == [count(text[:i]) for i in range(len(text) + 1)]
        assert row.n_bytes == len(text.encode())


def test_odd_texts_and_truncation(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    docs = documents(spark, ODD_TEXTS)
    counted = prefix_token_counts(docs, default_tokenizer()).withColumn("cut", longest_prefix(F.col("prefix_tokens"), 5))
    alone = {r.doc_id: r.n for r in docs.select("doc_id", token_count(F.col("text"), default_tokenizer()).alias("n")).collect()}
    for row in counted.collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.prefix_tokens[-1] == alone[row.doc_id] == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert row.prefix_tokens[row.cut] <= 5 and all(n > 5 for n in row.prefix_tokens[row.cut + 1 :])
    assert prefix_token_counts(documents(spark, []), default_tokenizer()).count() == 0


def test_every_token_is_packed_once(spark):
    sizes = [*range(1, 300), 5000, 4096, 12_288, 0, None, 7, 7]
    items = spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "doc_id long, n_tokens long")
    rows = pack_sequences(items, (256, 512, 4096), group_pieces=100).collect()
    parts = defaultdict(list)
    for row in rows:
        assert row.length in (256, 512, 4096) and row.n_tokens == sum(p.n_tokens for p in row.parts) <= row.length
        for part in row.parts:
            parts[part.doc_id].append((part.first_token, part.n_tokens))
    assert len({row.sequence_id for row in rows}) == len(rows)
    for i, n in enumerate(sizes):
        end = 0
        for first, size in sorted(parts[i]):
            assert first == end
            end += size
        assert end == (n or 0)
    assert pack_sequences(items.limit(0)).count() == 0


def test_bins_shrink_to_their_contents():
    place, bins = pack_sizes(np.array([300, 200, 90]), (128, 512, 1024))
    assert sorted(bins.tolist()) == [128, 512] and place[0] == place[1] != place[2]


def cheapest(sizes, lengths):
    """Least cost of packing ``sizes``, by trying every way to share them among bins."""
    best = float("inf")

    def place(rest, bins):
        nonlocal best
        if not rest:
            best = min(best, sum(sequence_cost(min(n for n in lengths if n >= b)) for b in bins))
            return
        for i, b in enumerate(bins):
            if b + rest[0] <= max(lengths):
                place(rest[1:], [*bins[:i], b + rest[0], *bins[i + 1 :]])
        place(rest[1:], [*bins, rest[0]])

    place(list(sizes), [])
    return best


def test_packing_costs_little_more_than_the_best_possible():
    pick, lengths = random.Random(8), (512, 1024, 2048, 4096)
    costs, least = [], []
    for _ in range(150):
        sizes = [pick.randint(1, pick.choice([300, 1500, 4096])) for _ in range(pick.randint(1, 7))]
        place, bins = pack_sizes(np.array(sizes), lengths)
        assert all(np.bincount(place, weights=sizes) <= bins)
        costs.append(sum(map(sequence_cost, bins.tolist())))
        least.append(cheapest(sizes, lengths))
    assert all(cost >= best - 1e-6 for cost, best in zip(costs, least))
    assert sum(costs) < 1.03 * sum(least)


def test_several_lengths_together_cost_less_than_any_alone():
    sizes = np.random.default_rng(5).lognormal(5.5, 1.2, 5000).astype(int).clip(1, 4096)
    cost = lambda lengths: sum(map(sequence_cost, pack_sizes(sizes, lengths)[1].tolist()))
    _, bins = pack_sizes(sizes, (512, 1024, 2048, 4096))
    assert min(np.bincount(bins)[[512, 1024, 2048, 4096]]) > 20
    assert cost((512, 1024, 2048, 4096)) < 0.98 * cost((4096,))
