import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fuelstar.llm.curve_packing import hilbert_keys, pack_along_curve
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 5), (3, 3), (4, 2)])
def test_the_curve_visits_every_cell_and_only_steps_to_neighbours(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def check_packing(pieces, texts, length):
    """Every token of every text is in exactly one piece, and no sequence has gaps or padding."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.length, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert set(found) == set(range(len(texts)))
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for start, ids, size, whole in sorted(found[i]):
            assert start == at and ids == expected[at : at + size] and whole == len(expected)
            at += size
        assert at == len(expected)
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length and at & (at - 1) == 0
    return sequences


def test_every_token_is_packed_once(spark):
    texts = [*ODD_TEXTS, "ends <|endoftext|> and goes on<|endoftext|>", *[prose(i, 5 + 37 * i % 700) for i in range(60)]]
    sequences = check_packing(pack_along_curve(documents(spark, texts).repartition(5)).collect(), texts, 1024)
    assert sum(sum(size for _, size in parts) == 1024 for parts in sequences.values()) > 20


def test_short_sequences_and_hot_copies(spark):
    texts = ["the very same text"] * 300 + [prose(i, 9) for i in range(50)]
    check_packing(pack_along_curve(documents(spark, texts), length=16).collect(), texts, 16)


def test_empty_table(spark):
    assert pack_along_curve(documents(spark, [])).collect() == []


def test_null_and_repeated_ids_are_packed_each_time(spark):
    rows = [(None, "a b c"), (None, "a b c"), (4, "x"), (4, None)]
    pieces = pack_along_curve(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(p.length for p in pieces if p.doc_id is None) == 8
    assert sum(p.length for p in pieces if p.doc_id == 4) == 3


def test_like_texts_share_sequences(spark):
    """Texts of two made-up subjects, mixed in the table, end up with their own kind."""
    subjects = ["engine piston valve gearbox clutch turbo exhaust".split(), "flour butter sugar oven recipe dough yeast".split()]
    pick = np.random.default_rng(3)
    texts = [" ".join(pick.choice(subjects[i % 2], 60)) for i in range(400)]
    kinds = defaultdict(list)
    for p in pack_along_curve(documents(spark, texts)).collect():
        kinds[p.sequence_id].append(p.doc_id % 2)
    mixed = [kind for kind in kinds.values() if len(set(kind)) > 1]
    assert len(mixed) < len(kinds) / 5
