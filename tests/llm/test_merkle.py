import hashlib

import pytest
from pyspark.sql import functions as F

from fuelstar.llm.merkle import folded, prove, row_digest, siblings

COLUMNS = "doc_id long, source string, text string, tree string, pos string, slot0 string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return sha("".join(texts))


def climb(nodes):
    """The top of a tree over ``nodes`` and the siblings of each node on its way up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf_no in members[i]:
                    paths[leaf_no] += [nodes[j] for j in run if j != i]
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    """doc_id -> (leaf, subroot, root, all siblings), for unique ids."""
    first = lambda value: (value is not None, value if value is None else value.encode())
    sources = sorted({r[1] for r in rows}, key=first)
    out, tops = {}, []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: r[0])
        top, paths = climb([leaf(*r) for r in own])
        tops.append(top)
        out |= {r[0]: [leaf(*r), source, path] for r, path in zip(own, paths)}
    root, last = climb(tops)
    return {
        key: (digest, tops[sources.index(source)], root, "".join(path + last[sources.index(source)]))
        for key, (digest, source, path) in out.items()
    }


def proofs(spark, rows):
    table = spark.createDataFrame([(*r, "tree", "pos", "slot0") for r in rows], COLUMNS)
    digest = row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    changed = row_digest(F.col("doc_id"), F.col("source"), F.concat("text", F.lit("!")))
    found = F.when(F.col("doc_id") == 7, changed).otherwise(digest)
    return prove(table.withColumns({"leaf": digest, "found": found})).select(
        "doc_id", "leaf", "subroot", "root", siblings(F.col("steps")).alias("siblings"),
        (folded(F.col("found"), F.col("steps")) == F.col("root")).alias("sound"),
    ).collect()


@pytest.mark.parametrize("sizes", [[1], [2], [3], [28], [1, 1], [5, 1, 40, 3], [1] * 11])
def test_trees_equal_a_plain_computation(spark, sizes):
    names = [None, "", "é", "z", "a", "Z", "中", *map(str, range(9))]
    rows = [(i * 10 + k, names[k], None if i % 5 == 4 else f"text\n{i}") for k, n in enumerate(sizes) for i in range(n)]
    got = proofs(spark, rows)
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r[1:5]) for r in got} == expected(rows)
    assert all(r.sound for r in got if r.doc_id != 7)


def test_a_changed_row_is_found(spark):
    got = proofs(spark, [(i, "a", f"text {i}") for i in range(20)])
    assert [r.doc_id for r in got if not r.sound] == [7]


def test_repeated_and_null_ids_each_get_a_proof(spark):
    got = proofs(spark, [(None, "a", "x"), (3, "a", "y"), (3, "a", "y"), (3, "a", "z"), (None, None, None)])
    assert len(got) == 5 and all(r.sound for r in got)


def test_empty_table(spark):
    assert proofs(spark, []) == []


def test_values_cannot_run_into_each_other(spark):
    one, other = spark.range(1).select(
        row_digest(F.lit("ab"), F.lit("c")).alias("x"), row_digest(F.lit("a"), F.lit("bc")).alias("y")
    ).first()
    assert one != other
