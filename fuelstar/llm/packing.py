"""Pack texts into training sequences of several permitted lengths at the least cost.

Best-fit decreasing for bins of variable size. Pieces are placed from the
longest to the shortest, each into the open bin it fills best. When none fits, a
new bin is opened in the size that costs least for each token it will hold, which
is found by filling every permitted size with the pieces still to place. A long
sequence wastes less room, but its attention costs more for every token, so the
lengths share the work. In the end, every bin shrinks to the smallest permitted
length that holds its contents.

The table is packed in groups of bounded size, dealt out at random, so that no
task depends on the number of rows; a group is large enough that its last,
half-empty bins do not matter.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.shared import keep
from fuelstar.llm.token_counts import default_tokenizer, token_count
from fuelstar.sources.tables import read_table

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
# Costs are in tokens of a short sequence. Every sequence has a fixed part, and attention
# doubles the cost of a token in a sequence of ATTENTION_LENGTH tokens (12 times the width of
# the model, here 2,048, for causal attention).
SEQUENCE_COST = 16
ATTENTION_LENGTH = 24_576
# About so many pieces are packed together.
GROUP_PIECES = 50_000


def sequence_cost(length: int) -> float:
    """What it costs to train on one sequence of ``length`` tokens, padding included."""
    return SEQUENCE_COST + length + length * length / ATTENTION_LENGTH


def _pack(sizes: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Best fit of pieces (sorted, longest first) into bins opened in any of ``lengths``.

    Returns each piece's bin and each bin's final length.
    """
    # For every number of free tokens, the first piece that is no longer.
    fitting = (len(sizes) - np.searchsorted(sizes[::-1], np.arange(lengths[-1] + 1), side="right")).tolist()
    pieces, costs = sizes.tolist(), {length: sequence_cost(length) for length in lengths}

    def cost_per_token(first: int, length: int) -> float:
        """Cost of a bin that holds piece ``first`` and the longest later ones that fit."""
        free, at = length - pieces[first], first + 1
        while (at := max(at, fitting[free])) < len(pieces):
            free -= pieces[at]
            at += 1
        return costs[length] / (length - free)

    room: list[tuple[int, int]] = []  # (free tokens, bin), sorted
    place, filled = np.empty(len(pieces), np.int64), []
    for i, size in enumerate(pieces):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, bin = room.pop(at)
        else:
            free = min((length for length in lengths if length >= size), key=lambda length: cost_per_token(i, length))
            bin = len(filled)
            filled.append(0)
        place[i] = bin
        filled[bin] += size
        if free > size:
            insort(room, (free - size, bin))
    return place, np.array(lengths, np.int64)[np.searchsorted(lengths, filled)]


def pack_sizes(sizes: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's bin and each bin's length; ``sizes`` must be positive and not exceed ``max(lengths)``.

    Opening all lengths is compared with opening only one of them, and the cheapest packing counts.
    """
    lengths = sorted(lengths)
    order = np.argsort(-sizes, kind="stable")
    longest = int(sizes.max(initial=0))
    # A bin of a single length may still shrink to any other.
    options = [_pack(sizes[order], lengths)]
    for length in lengths:
        if len(lengths) > 1 and length >= longest:
            place, _ = _pack(sizes[order], [length])
            filled = np.bincount(place, weights=sizes[order])
            options.append((place, np.array(lengths, np.int64)[np.searchsorted(lengths, filled)]))
    place, bins = min(options, key=lambda option: sum(map(sequence_cost, option[1].tolist())))
    out = np.empty_like(place)
    out[order] = place
    return out, bins


def pack_sequences(
    items: DataFrame, lengths: Sequence[int] = SEQUENCE_LENGTHS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Pack the rows of ``items`` (doc_id, n_tokens) into sequences.

    An item longer than the largest permitted length is cut: all parts but the
    last fill a whole sequence. Returns one row per sequence: sequence_id,
    length (a permitted one), n_tokens (of content) and parts, an array of
    (doc_id, first_token, n_tokens) in the order of packing. Every token of every
    item is in exactly one sequence. Items without tokens, or with a null count,
    have none to place. Repeated rows are packed each time; a null doc_id is kept.
    """
    largest = max(lengths)
    items = keep(items.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens")).where("n_tokens > 0"), "sizes")
    whole = F.floor((F.col("n_tokens") - 1) / largest)
    pieces = items.select(
        "doc_id",
        F.explode(F.sequence(F.lit(0).cast("long"), whole)).alias("part"),
        "n_tokens",
    ).select(
        "doc_id",
        (F.col("part") * largest).alias("first_token"),
        F.least(F.col("n_tokens") - F.col("part") * largest, F.lit(largest)).alias("n_tokens"),
    )
    count = items.agg(F.sum(whole + 1)).first()[0] or 0
    groups = -(-count // group_pieces) or 1
    # The hash spreads the parts of one long item, and rows that share an id, over all groups.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "first_token", "n_tokens"), F.lit(groups)))

    def run(keys: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("first_token", "ascending")])
        sizes = table.column("n_tokens").to_numpy()
        place, bins = pack_sizes(sizes, lengths)
        order = np.argsort(place, kind="stable")
        parts = table.select(["doc_id", "first_token", "n_tokens"]).take(pa.array(order)).combine_chunks()
        starts = np.searchsorted(place[order], np.arange(len(bins) + 1)).astype(np.int32)
        columns = {
            "sequence_id": pa.array([f"{keys[0].as_py()}-{i}" for i in range(len(bins))], pa.string()),
            "length": pa.array(bins.astype(np.int32)),
            "n_tokens": pa.array(np.bincount(place, weights=sizes, minlength=len(bins)).astype(np.int32)),
            "parts": pa.ListArray.from_arrays(pa.array(starts), parts.to_struct_array().combine_chunks()),
        }
        return pa.table(columns)

    part = "array<struct<doc_id:long,first_token:long,n_tokens:long>>"
    return dealt.groupBy("group").applyInArrow(run, f"sequence_id string, length int, n_tokens int, parts {part}")


def packed_texts(docs: DataFrame, tokenizer: str | None = None, lengths: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """Count the tokens of ``docs`` (doc_id, text) and pack them; ``tokenizer`` is a path, see ``token_count``."""
    counted = docs.select("doc_id", token_count(F.col("text"), tokenizer or default_tokenizer()).alias("n_tokens"))
    return pack_sequences(counted, lengths)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every row of ``documents`` into training sequences of 512 to 4096 tokens."""
    return packed_texts(read_table(spark, data_dir, "documents"))
