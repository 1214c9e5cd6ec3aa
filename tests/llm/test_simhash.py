"""SimHash groups against comparing every pair."""

import re

import numpy as np
import xxhash

from fuelstar.llm import simhash
from fuelstar.llm.simhash import close_fingerprints, drop_near_duplicates, near_duplicate_groups
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(prints, max_bits=3):
    roots = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits and roots[i] != roots[j]:
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return roots


def test_groups_equal_comparison_of_all_pairs(spark):
    base = prose(5, 300)
    near = [base.replace(f" {word} ", " changed ", 1) for word in base.split()[5:45:2]]
    texts = [*ODD_TEXTS, base, base, *near, *(prose(i, 40) for i in range(10, 60))]
    prints = [plain_fingerprint(text) for text in texts]
    got = {row.doc_id: row for row in near_duplicate_groups(documents(spark, texts)).collect()}
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == plain_roots(prints)


def test_crowded_keys_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 16)
    random = np.random.default_rng(2)
    prints = [int(p) for p in np.unique(np.uint64(12345) ^ (np.uint64(1) << random.integers(0, 12, 300).astype(np.uint64)))]
    prints += [p ^ (1 << 20) ^ (1 << 33) for p in prints] + [int(p) for p in random.integers(0, 1 << 63, 50)]
    links = close_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    assert all((a.a ^ a.b).bit_count() <= 3 * len(prints) for a in links)
    number = {p: i for i, p in enumerate(prints)}
    roots = list(range(len(prints)))
    for a, b in ((number[link.a], number[link.b]) for link in links):
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    assert roots == plain_roots(prints)


def test_one_row_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, ["same text", "same text", None, "", prose(3, 50)])
    docs = docs.union(docs.where("doc_id = 0"))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 2, 4]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0
