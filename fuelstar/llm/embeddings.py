"""Near-duplicate embeddings by product quantisation, without missing a pair.

A coarse quantiser deals the vectors into inverted lists. Within its list a
vector is stored as a short code: one byte for each part of its residual, the
difference to the list's centre. A search compares a vector with the codes of
enough lists by table lookups and computes the exact cosine of what is left.

Both steps discard only what cannot be a match. For unit vectors a cosine of at
least ``s`` is a distance of at most ``sqrt(2 - 2 s)``. A list is skipped when the
plane between its centre and the vector's own is further away than that; a code
is skipped when its distance, less the stored error of the code, is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.components import connected_components, join_roots
from fuelstar.llm.shared import keep
from fuelstar.sources.tables import read_table

# Vectors that the quantisers are trained on; all vectors are indexed.
TRAINING_VECTORS = 16_384
MOST_LISTS = 1024
PARTS, WORDS = 8, 64
# Rows of each side that a task compares at once; longer lists are dealt out in blocks.
BLOCK_ROWS = 2048
# Covers rounding in the single-precision bounds.
SLACK = 1e-3


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of unit length in double precision; shorter vectors are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    # Dividing by the largest component first keeps the squares of huge and tiny vectors in range.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T), 0)


def _centres(points: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """k-means; starts from evenly chosen points, so the result depends only on the input."""
    centres = points[np.linspace(0, len(points) - 1, min(n, len(points))).astype(int)]
    for _ in range(rounds):
        near = _square_distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        counts = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return np.unique(centres, axis=0)


@dataclass
class Quantiser:
    lists: np.ndarray
    parts: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def train(cls, vectors: np.ndarray, n_lists: int) -> Quantiser:
        lists = _centres(vectors, n_lists)
        residual = vectors - lists[_square_distances(vectors, lists).argmin(axis=1)]
        parts = [part for part in np.array_split(np.arange(vectors.shape[1]), PARTS) if len(part)]
        return cls(lists, parts, [_centres(residual[:, part], WORDS) for part in parts])

    def index(self, vectors: np.ndarray, reach: float):
        """Each vector's list, its code and the code's error, and the lists that can hold vectors within ``reach``."""
        distance = _square_distances(vectors, self.lists)
        home = distance.argmin(axis=1)
        own = distance[np.arange(len(vectors)), home][:, None]
        between = np.sqrt(_square_distances(self.lists, self.lists))[home]
        probed = distance - own <= 2 * (reach + SLACK) * between
        probed[np.arange(len(vectors)), home] = True
        residual = vectors - self.lists[home]
        code = np.empty((len(vectors), len(self.parts)), np.uint8)
        missed = np.zeros(len(vectors))
        for i, (part, words) in enumerate(zip(self.parts, self.words)):
            far = _square_distances(residual[:, part], words)
            code[:, i] = far.argmin(axis=1)
            missed += far.min(axis=1)
        return home, code, np.sqrt(missed), probed

    def code_distances(self, queries: np.ndarray, home: int, code: np.ndarray) -> np.ndarray:
        """Distance of every query to every code of one list, summed from a table per part."""
        residual, total = queries - self.lists[home], np.zeros((len(queries), len(code)), np.float32)
        for i, (part, words) in enumerate(zip(self.parts, self.words)):
            total += _square_distances(residual[:, part], words).astype(np.float32)[:, code[:, i]]
        return np.sqrt(total)


def _compare(key: tuple[pa.Scalar, ...], table: pa.Table, quantiser: Quantiser, cosine: float) -> pa.Table:
    """Count each query's matches in a block of one list, and connect what matches."""
    is_query = table.column("query").to_numpy()
    side = lambda flag: table.filter(pa.array(is_query == flag)).combine_chunks()
    queries, stored = side(True), side(False)
    found = {"key": [], "links": [], "other": []}
    if len(queries) and len(stored):
        read = lambda t, name: t.column(name).to_numpy()
        matrix = lambda t, name, kind: np.frombuffer(b"".join(t.column(name).to_pylist()), kind).reshape(len(t), -1)
        x, y, code = matrix(queries, "vector", float), matrix(stored, "vector", float), matrix(stored, "code", np.uint8)
        keys, names = np.unique(np.concatenate([read(queries, "key"), read(stored, "key")]), return_inverse=True)
        left, right = names[: len(queries)], names[len(queries) :]
        copies, reach = read(stored, "copies"), np.sqrt(2 - 2 * cosine)
        near = quantiser.code_distances(x, key[1].as_py(), code) - read(stored, "error") <= reach + SLACK
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        match = near[np.ix_(rows, columns)] & (x[rows] @ y[columns].T >= cosine)
        match &= left[rows][:, None] != right[columns]
        links = match @ copies[columns]
        roots = np.arange(len(keys))
        a, b = np.nonzero(match)
        roots = join_roots(roots, left[rows][a], right[columns][b])
        some = np.flatnonzero(links)
        joined = np.flatnonzero(roots != np.arange(len(keys)))
        found["key"] = [keys[left[rows][some]], keys[joined]]
        found["links"] = [links[some], np.zeros(len(joined), np.int64)]
        found["other"] = [keys[left[rows][some]], keys[roots[joined]]]
    return pa.table({name: pa.array(np.concatenate([np.empty(0, np.int64), *part]), pa.int64()) for name, part in found.items()})


def _matches(classes: DataFrame, cosine: float) -> DataFrame:
    """(key, links, other): numbers of matching vectors to add up per key, and links that connect all matches."""
    size = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    n, width = size[0], size[1] or 1
    sample = classes.orderBy(F.xxhash64("key"), "key").limit(TRAINING_VECTORS).select("embedding").toArrow()
    vectors = _unit(sample.column(0).combine_chunks(), width) if n else np.ones((1, width))
    quantiser = Quantiser.train(vectors, int(np.clip(np.sqrt(n), 1, MOST_LISTS)))
    shared = classes.sparkSession.sparkContext.broadcast(quantiser)
    reach = np.sqrt(2 - 2 * cosine)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(first, BLOCK_ROWS)
                vectors = _unit(batch.column("embedding"), width)
                home, code, error, probed = shared.value.index(vectors, reach)
                ends = np.concatenate([[0], np.cumsum(probed.sum(axis=1))]).astype(np.int32)
                columns = {
                    **{name: batch.column(name) for name in ("space", "key", "copies")},
                    "vector": pa.array([row.tobytes() for row in vectors], pa.binary()),
                    "home": pa.array(home.astype(np.int32)),
                    "code": pa.array([row.tobytes() for row in code], pa.binary()),
                    "error": pa.array(error),
                    "probes": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(probed)[1].astype(np.int32))),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = "space long, key long, copies long, vector binary, home int, code binary, error double, probes array<int>"
    indexed = keep(classes.select("space", "key", "copies", "embedding").mapInArrow(index, schema), "quantised")

    columns = ["space", "list", "query", "key", "copies", "vector", "code", "error"]
    stored = indexed.withColumns({"list": F.col("home"), "query": F.lit(False)})
    asked = indexed.withColumns({"list": F.explode("probes"), "query": F.lit(True)})
    places = ["space", "list"]
    blocks = lambda rows: F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
    sizes = stored.groupBy(*places).agg(blocks(stored).alias("stored_blocks")).join(
        asked.groupBy(*places).agg(blocks(asked).alias("query_blocks")), places
    )
    own, other = F.when(F.col("query"), F.col("query_blocks")), F.when(F.col("query"), F.col("stored_blocks"))
    own, other = own.otherwise(F.col("stored_blocks")), other.otherwise(F.col("query_blocks"))
    met = (
        stored.select(*columns)
        .unionByName(asked.select(*columns))
        .join(sizes, places)
        .withColumn("mine", F.pmod(F.xxhash64("key"), own).cast("int"))
        .withColumn("theirs", F.explode(F.sequence(F.lit(0), other - 1)))
        .withColumn("query_block", F.when(F.col("query"), F.col("mine")).otherwise(F.col("theirs")))
        .withColumn("stored_block", F.when(F.col("query"), F.col("theirs")).otherwise(F.col("mine")))
    )
    return met.groupBy(*places, "query_block", "stored_block").applyInArrow(
        lambda key, table: _compare(key, table, shared.value, cosine), "key long, links long, other long"
    )


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding, label) with equal labels and a cosine of at least ``cosine``.

    Returns one row per input row: vec_id, n_links (other rows linked directly),
    component_id (smallest vec_id reachable by links) and kept (whether the row
    is its component's smallest). A row links with nothing if its label or
    vector is null, or its vector is empty, all zeros or holds a null or
    non-finite component; vectors of different lengths do not link either. Rows
    with equal vectors are compared once and counted each.
    """
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda v: v != 0)
    keyed = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable")).withColumn(
        "key", F.when(F.col("usable"), F.xxhash64("label", "embedding"))
    )
    classes = keep(
        keyed.where("usable").groupBy("key").agg(
            F.xxhash64(F.first("label"), F.size(F.first("embedding"))).alias("space"),
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        ),
        "vectors",
    )
    matches = keep(_matches(classes, cosine), "matches")
    labels = connected_components(matches.select(F.col("key").alias("a"), F.col("other").alias("b")))
    links = matches.groupBy("key").agg(F.sum("links").alias("links"))
    known = (
        classes.select("key", "copies", "first")
        .join(links, "key", "left")
        .join(labels.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    smallest = known.groupBy("root").agg(F.min("first").alias("component"))
    facts = known.join(smallest, "root").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component"
    )
    component = F.coalesce("component", "vec_id")
    return keyed.select("vec_id", "key").join(facts, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table at a cosine of 0.98."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.98)
