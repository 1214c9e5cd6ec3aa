"""Merkle manifest of a table: one root for all rows, and for each row the proof that it belongs there.

Every row's digest is a leaf. The leaves of a source, in the order of their ids,
form a tree: each three neighbours are hashed into their parent, until one node
is left. The sources' top nodes, in the order of the sources, form the last tree
in the same way, whose top is the root.

A level is a table of parents with one column per child: conditional aggregates
spread the children over these slots, all slots together give the parent's digest,
and all slots but a child's own are the siblings that its proof needs. Rows are
numbered by a range sort, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelstar.llm.shared import keep

FANOUT = 3
SLOTS = [f"slot{i}" for i in range(FANOUT)]
# One step of a proof: the digests left and right of a node, in the order in which they are hashed.
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length before it, so that no text can pass for two values."""
    texts = [value.cast("string") for value in values]
    marked = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*marked), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``steps``."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(steps: Column) -> Column:
    """All digests of a proof as one text, from the leaf's level to the root's."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's ``pos`` in its group, the group's ``size``, and ``tree``, a number that sorts as the groups do."""
    rows = keep(rows, "leaves")
    placed = keep(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("place", F.monotonically_increasing_id()),
        "sorted",
    ).withColumn("part", F.shiftright("place", 33))
    # One row for each part that a group lies in, so a window holds no more rows than the sort had tasks.
    parts = placed.groupBy(F.col(group).alias("of"), F.col("part").alias("in")).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    whole = Window.partitionBy("of")
    parts = parts.select(
        "of", "in", "first",
        (F.sum("n").over(whole.orderBy("in")) - F.col("n")).alias("before"),
        F.sum("n").over(whole).alias("size"),
        F.min("first").over(whole).alias("tree"),
    )
    found = placed.join(parts, F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return found.select(*rows.columns, "tree", "size", (F.col("place") - F.col("first") + F.col("before")).alias("pos"))


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash ``nodes`` (tree, size, pos, digest) level by level.

    Returns the parents of every level with their children's digests in slots,
    and the top node (tree, digest) of every tree.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels, tops = [], nodes.where("size = 1").select("tree", "digest")
    while largest > 1:
        slot = lambda i: F.max(F.when(F.col("pos") % FANOUT == i, F.col("digest")))
        parents = keep(
            nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("pos") / FANOUT).alias("parent"))
            .agg(*[slot(i).alias(name) for i, name in enumerate(SLOTS)]),
            "level",
        )
        levels.append(parents)
        nodes = parents.select(
            "tree",
            F.ceil(F.col("size") / FANOUT).alias("size"),
            F.col("parent").alias("pos"),
            F.sha2(F.concat_ws("", *SLOTS), 256).alias("digest"),
        )
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "digest"))
        largest = -(-largest // FANOUT)
    return levels, tops


def _with_steps(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add to ``nodes`` (tree, pos and others) their ``steps`` up to the top of their tree."""
    none = F.expr(f"cast(array() as {STEPS})")
    if not levels:
        return nodes.withColumn("steps", none)
    above = _with_steps(levels[0].withColumn("pos", F.col("parent")).drop("parent", "size"), levels[1:])
    above = above.withColumnsRenamed({"tree": "of", "pos": "parent", "steps": "higher"})
    slot = F.col("pos") % FANOUT
    step = F.struct(
        F.concat_ws("", *[F.when(slot > i, F.col(name)) for i, name in enumerate(SLOTS)]).alias("before"),
        F.concat_ws("", *[F.when(slot < i, F.col(name)) for i, name in enumerate(SLOTS)]).alias("after"),
    )
    joined = nodes.withColumnsRenamed({name: f"own_{name}" for name in SLOTS}).join(
        above, (F.col("tree") == F.col("of")) & (F.floor(F.col("pos") / FANOUT) == F.col("parent")), "left"
    )
    steps = F.when(F.col("of").isNull(), none).otherwise(F.concat(F.array(step), "higher"))
    own = [F.col(f"own_{name}").alias(name) if name in SLOTS else F.col(name) for name in nodes.columns]
    return joined.select(*own, steps.alias("steps"))


def prove(leaves: DataFrame) -> DataFrame:
    """Build the trees over ``leaves`` (doc_id, source, leaf, found) and return each row's proof.

    ``leaf`` is the row's digest when the manifest is made, ``found`` the digest
    of the same row in the copy to be checked; it takes no part in the trees.
    Returns one row per input row: these columns without ``source``, ``subroot``
    (the top of its source's tree), ``root``, and ``steps``, the siblings from the
    leaf up to the root. A copy of the row is sound if ``folded(found, steps)``
    equals ``root``.

    A null source is one of its own and comes first, as does a null doc_id in its
    source. Rows with equal ids are ordered by their digests. An empty table gives
    no rows. Other columns are ignored.
    """
    rows = leaves.select("doc_id", "source", "leaf", "found")
    nodes = keep(_numbered(rows, "source", ["doc_id", "leaf", "found"]).drop("source"), "nodes")
    levels, tops = _levels(nodes.select("tree", "size", "pos", F.col("leaf").alias("digest")))

    # The sources' top nodes are the leaves of one more tree.
    subroots = tops.select(F.lit(0).alias("all"), F.col("tree").alias("source"), F.col("digest").alias("subroot"))
    subroots = keep(_numbered(subroots, "all", ["source"]), "subroots")
    upper, top = _levels(subroots.select("tree", "size", "pos", F.col("subroot").alias("digest")))
    root = top.first()
    sources = _with_steps(subroots.select("source", "subroot", "tree", "pos"), upper).select(
        "source", "subroot", F.col("steps").alias("last_steps")
    )
    proofs = _with_steps(nodes.drop("size"), levels).join(sources, F.col("tree") == F.col("source"))
    return proofs.select(
        "doc_id", "leaf", "found", "subroot",
        F.lit(root.digest if root else None).cast("string").alias("root"),
        F.concat("steps", "last_steps").alias("steps"),
    )
