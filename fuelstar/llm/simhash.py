"""Near-duplicate texts by SimHash: fingerprints a few bits apart belong together.

Each text gets a 64-bit fingerprint, the majority vote over the hashes of its
word shingles. Two texts are linked when their fingerprints differ in at most
``max_bits`` bits, and linked texts form a group.

The search for such pairs works on distinct fingerprints and loses none:

* Fingerprints are cut into ``max_bits + 2`` blocks. Two that differ in at most
  ``max_bits`` bits share at least two whole blocks, so every pair meets under
  one of the keys made of two blocks.
* Within a key, a table holds each fingerprint's Hamming distance to a set of
  pivots. By the triangle inequality a pair whose distances to any pivot differ
  by more than ``max_bits`` cannot be close; only the rest is compared bit by bit.
* A key with very many fingerprints is dealt out as pairs of bounded parts, and
  each task returns a spanning tree of the links it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.components import connected_components, join_roots
from fuelstar.llm.shared import keep
from fuelstar.llm.words import NOT_BLANK, find_words, lower_ascii, text_slices
from fuelstar.sources.tables import read_table

# Most fingerprints of one key that are compared in one go; larger keys are dealt out in parts.
PART_ROWS = 4096
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(16)], dtype=np.uint64)


def _fingerprints(data: np.ndarray, rows: np.ndarray, shingle_words: int) -> np.ndarray:
    data = lower_ascii(data)
    starts, ends, bounds = find_words(data, rows, NOT_BLANK)
    out = np.zeros(len(rows) - 1, dtype=np.uint64)
    if not len(starts):
        return out
    # Copy the words with one space after each, so that a shingle is one slice.
    kept = NOT_BLANK[data]
    lengths = ends - starts
    at = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(at[-1] + lengths[-1] + 1, 0x20, dtype=np.uint8)
    letters = np.ones(len(joined), dtype=bool)
    letters[at + lengths] = False
    joined[letters] = data[kept]

    counts = np.diff(bounds)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    full = np.flatnonzero(shingles)
    firsts = np.concatenate([[0], np.cumsum(shingles[full])])
    word = np.arange(firsts[-1]) + np.repeat(bounds[:-1][full] - firsts[:-1], shingles[full])
    last = np.minimum(word + shingle_words, np.repeat(bounds[1:][full], shingles[full])) - 1
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(text[a:b], 42) for a, b in zip(at[word].tolist(), (at[last] + lengths[last]).tolist())),
        dtype=np.uint64,
        count=len(word),
    )
    for i, row in enumerate(full.tolist()):
        bits = np.unpackbits(hashes[firsts[i] : firsts[i + 1]].view(np.uint8).reshape(-1, 8), axis=1)
        majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
        out[row] = np.packbits(majority).view(np.uint64)[0]
    return out


def fingerprint(text, shingle_words: int = 3):
    """Column of 64-bit fingerprints (as signed longs); a text without words, or null, has fingerprint zero.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. Repeated shingles count each time; a text of fewer words than a
    shingle is one shingle.
    """

    @F.arrow_udf("long")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [_fingerprints(*part, shingle_words).view(np.int64) for part in text_slices(batch)]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64))

    return run.asNondeterministic()(text)


def _links_in_groups(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links between fingerprints of the same group at most ``max_bits`` bits apart."""
    order = np.lexsort((np.bitwise_count(prints ^ PIVOTS[0]), group))
    group, prints = group[order], prints[order]
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    roots, active, step = np.arange(len(prints)), np.arange(len(prints)), 0
    while len(active):
        step += 1
        active = active[active + step < len(prints)]
        other = active + step
        # Rows are sorted by their distance to the first pivot, so a row that is past its reach stays past it.
        near = (group[active] == group[other]) & (table[other, 0] - table[active, 0] <= max_bits)
        active = active[near]
        left = active[roots[active] != roots[active + step]]
        left = left[np.abs(table[left] - table[left + step]).max(axis=1, initial=0) <= max_bits]
        left = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        roots = join_roots(roots, left, left + step)
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return prints[linked], prints[roots[linked]]


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each (table, key, part, other part), which arrive together, as a stream."""
    names = ["table", "key", "part", "other", "print"]
    held = [np.empty(0, np.int64) for _ in names]
    empty = True
    while True:
        batch = next(batches, None)
        if batch is not None:
            held = [np.concatenate([h, batch.column(n).to_numpy(zero_copy_only=False)]) for h, n in zip(held, names)]
            empty = False
            if len(held[0]) < 8 * PART_ROWS:
                continue
        if not empty and len(held[0]):
            new = np.zeros(len(held[0]), dtype=bool)
            for column in held[:4]:
                new[1:] |= column[1:] != column[:-1]
            group = np.cumsum(new)
            # The last group may go on in the next batch.
            done = len(group) if batch is None else int(np.searchsorted(group, group[-1]))
            a, b = _links_in_groups(group[:done], held[4][:done].view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            held = [column[done:] for column in held]
        if batch is None:
            return


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) at most ``max_bits`` bits apart.

    The links form spanning trees: two fingerprints are connected by them
    exactly when a chain of close fingerprints connects them.
    """
    blocks = np.array_split(np.arange(64), max_bits + 2)
    masks = []
    for pair in combinations(blocks, 2):
        mask = sum(1 << int(bit) for block in pair for bit in block)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = prints.select(
        "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(mask)) for mask in masks])).alias("table", "key")
    ).select(F.col("table").cast("long"), "key", "print")
    sizes = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART_ROWS).cast("long")
    mine = F.pmod(F.xxhash64("print"), "parts")
    met = (
        keyed.join(sizes, ["table", "key"])
        .withColumn("parts", parts)
        .withColumn("mine", mine)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("table", "key", F.least("mine", "with").alias("part"), F.greatest("mine", "with").alias("other"), "print")
    )
    keys = ["table", "key", "part", "other"]
    return (
        met.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(lambda batches: _link_batches(batches, max_bits), "a long, b long")
    )


def _rooted(prints: DataFrame, max_bits: int) -> DataFrame:
    """(print, root): the smallest fingerprint that each distinct one of ``prints`` (column ``print``) reaches."""
    distinct = prints.select("print").distinct()
    labels = connected_components(close_fingerprints(distinct, max_bits))
    return distinct.join(labels.withColumnRenamed("node", "print"), "print", "left").select(
        "print", F.coalesce("root", "print").alias("root")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Give every document (doc_id, text) its fingerprint and the smallest doc_id of its group.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id. Null and empty texts share fingerprint zero and group like any
    other. A row without doc_id is grouped too but never names a group;
    component_id is null where no member has an id. Other columns are ignored.
    """
    printed = keep(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "fingerprints")
    first = printed.groupBy("print").agg(F.min("doc_id").alias("first"))
    rooted = keep(_rooted(printed, max_bits).join(first, "print"), "groups")
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return printed.join(named.select("print", "component_id"), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest doc_id, with all its columns.

    Of rows that share this id one stays; a group without any id keeps one row too.
    """
    text = F.col("text")
    marked = keep(
        docs.select(
            F.struct("*").alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            fingerprint(text, shingle_words).alias("print"),
        ),
        "fingerprinted",
    )
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row"))
    first = marked.groupBy("print").agg(F.min(order).alias("first"))
    stay = _rooted(marked, max_bits).join(first, "print").groupBy("root").agg(F.min("first").getField("row").alias("row"))
    return marked.join(stay, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, at most three bits apart."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
