"""Pack texts into full training sequences in which neighbours are alike.

A text's tokens are hashed into a vector, and a fixed random projection takes the
vector to a point in a few dimensions. A Hilbert curve runs through that space so
that points next to each other on the curve lie near each other. The table is
sorted along the curve, and each task fills one sequence after another with the
texts on its stretch of it.

A text that runs over the end of a sequence goes on in the next one, so full
sequences have no padding. What is left at the end of a stretch is cut at powers of
two, lengths that need no padding either.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.token_counts import PrefixCounter, _byte_letters, default_tokenizer
from fuelstar.session import work_dir
from fuelstar.sources.tables import read_table

SEQUENCE_TOKENS = 1024
# Stands between texts.
END_OF_TEXT = 0
HASHED = 4096
DIMENSIONS, BITS = 4, 15
# Tokens that a task turns into rows at once.
SLICE_TOKENS = 2 << 20


class TokenIds:
    """Token ids of texts as the ``tokenizers`` library gives them for a byte-level BPE file."""

    def __init__(self, path: str):
        self.counter = PrefixCounter(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, ranks = _byte_letters(), self.counter.ranks
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.ids = np.zeros(len(ranks), np.uint32)
        for token, number in content["model"]["vocab"].items():
            if token not in self.special:
                self.ids[ranks[bytes(map(letters.__getitem__, token))]] = number
        self.size = max(self.ids.max(), *self.special.values()) + 1

    def encode(self, text: str) -> list[np.ndarray]:
        """The ids of ``text`` in one or more parts."""
        ordinary = lambda part: self.ids[self.counter.encoding.encode_to_numpy(part, disallowed_special=())]
        parts, at = [], 0
        for found in self.counter.special.finditer(text):
            parts += [ordinary(text[at : found.start()]), np.array([self.special[found[0]]], np.uint32)]
            at = found.end()
        return [*parts, ordinary(text[at:] if at else text)]


@lru_cache(maxsize=1)
def _token_ids(path: str) -> TokenIds:
    return TokenIds(path)


@lru_cache(maxsize=1)
def _directions(size: int) -> np.ndarray:
    """What one occurrence of each token adds to a text's point: its hashed place and sign, projected."""
    random = np.random.default_rng(0)
    places, signs = random.integers(0, HASHED, size), random.choice([-1.0, 1.0], size)
    # A vocabulary is in order of frequency; frequent tokens tell texts apart the least.
    weights = np.log1p(np.arange(size)) / np.log1p(size)
    return (random.standard_normal((HASHED, DIMENSIONS))[places] * (signs * weights**2)[:, None]).astype(np.float32)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole numbers below ``2**bits``; columns times bits must stay below 64."""
    axes = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        half, below = 1 << bit, (1 << bit) - 1
        for axis in axes:
            upper = (axis & half) != 0
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axis ^= swapped
            axes[0] ^= np.where(upper, below, swapped)
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] & (1 << bit), (1 << bit) - 1, 0)
    axes ^= turned
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


def _curve_places(ids: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hilbert key of every text; text ``i`` has the ids from ``ends[i - 1]`` to ``ends[i]``, one at least."""
    starts = np.concatenate([[0], ends[:-1]])
    sums = np.add.reduceat(_directions(size)[ids], starts, axis=0) / np.sqrt(ends - starts)[:, None]
    cells = ((np.tanh(sums) + 1) / 2 * (1 << BITS)).astype(np.int64)
    return hilbert_keys(np.minimum(cells, (1 << BITS) - 1), BITS)


def _along_curve(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, place, row, ids) of every text, in the order of the curve within and across partitions."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, seen = _token_ids(tokenizer), 0
        end = np.array([END_OF_TEXT], np.uint32)
        kind = np.uint16 if tokens.size <= 1 << 16 else np.uint32

        def rows(doc_ids: list, parts: list[np.ndarray], sizes: list[int]) -> pa.RecordBatch:
            ids, ends = np.concatenate(parts), np.cumsum(sizes)
            bounds = np.concatenate([[0], ends]) * kind().itemsize
            buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids.astype(kind))]
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "place": pa.array(_curve_places(ids, ends, tokens.size)),
                "row": pa.array(np.arange(seen, seen + len(sizes))),
                "ids": pa.Array.from_buffers(pa.binary(), len(sizes), buffers),
            })

        for batch in batches:
            doc_ids, parts, sizes, held = [], [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = [*tokens.encode(text.as_py() or ""), end]
                doc_ids.append(doc_id)
                parts += own
                sizes.append(sum(map(len, own)))
                held += sizes[-1]
                if held >= SLICE_TOKENS:
                    yield rows(doc_ids, parts, sizes)
                    seen += len(sizes)
                    doc_ids, parts, sizes, held = [], [], [], 0
            if sizes:
                yield rows(doc_ids, parts, sizes)
                seen += len(sizes)

    encoded = docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, place long, row long, ids binary")
    # Written before the sort, which reads its input twice.
    path = f"{work_dir(docs.sparkSession)}/fuelstar/llm/encoded-{uuid.uuid4().hex}"
    encoded.write.option("compression", "zstd").parquet(path)
    order = ["place", "doc_id", "row"]
    return docs.sparkSession.read.schema(encoded.schema).parquet(path).repartitionByRange(*order).sortWithinPartitions(*order)


class _Stretch:
    """Cuts a stream of texts into sequences, holding back what doesn't fill one yet."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.ids = np.empty(0, np.uint32)
        # Spans of texts in the stream: doc_id, first token in the text, tokens here, tokens of the text.
        self.spans = pa.table({name: pa.array([], pa.int64()) for name in ("doc_id", "start", "here", "doc_tokens")})

    def add(self, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        sizes = pa.array(sizes.astype(np.int64))
        fresh = {"doc_id": doc_ids, "start": pa.array(np.zeros(len(sizes), np.int64)), "here": sizes, "doc_tokens": sizes}
        self.spans = pa.concat_tables([self.spans, pa.table(fresh)]).combine_chunks()
        self.ids = np.concatenate([self.ids, ids])

    def cut(self, ends: np.ndarray) -> pa.RecordBatch:
        """Take off the stream's front, in sequences that end at ``ends``, one row for each piece of a text."""
        here, first = self.spans.column("here").to_numpy(), self.spans.column("start").to_numpy()
        span_ends, taken = np.cumsum(here), int(ends[-1])
        stops = np.union1d(span_ends[span_ends < taken], ends)
        starts = np.concatenate([[0], stops[:-1]])
        owner = np.searchsorted(span_ends, starts, side="right")
        number = np.searchsorted(ends, starts, side="right")
        bounds = np.concatenate([[0], stops]).astype(np.int32) * 4
        data = self.ids[:taken].astype("<u4")
        pieces = pa.RecordBatch.from_pydict({
            "doc_id": self.spans.column("doc_id").take(pa.array(owner)).combine_chunks(),
            "start": pa.array(first[owner] + starts - (span_ends - here)[owner]),
            "length": pa.array(stops - starts),
            "doc_tokens": self.spans.column("doc_tokens").take(pa.array(owner)).combine_chunks(),
            "sequence_id": pa.array(self.sequence + number),
            "offset": pa.array(starts - np.concatenate([[0], ends])[number]),
            "ids": pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(bounds), pa.py_buffer(data)]),
        })
        self.sequence += len(ends)
        # The span that the last cut went through goes on with what is left of it.
        done = int(np.searchsorted(span_ends, taken, side="right"))
        rest = self.spans.slice(done)
        used = np.zeros(len(rest), np.int64)
        used[:1] = taken - (span_ends[done - 1] if done else 0)
        start, left = first[done:] + used, here[done:] - used
        self.spans = rest.set_column(1, "start", pa.array(start)).set_column(2, "here", pa.array(left))
        self.ids = self.ids[taken:]
        return pieces

    def full(self) -> Iterator[pa.RecordBatch]:
        count = len(self.ids) // self.length
        if count:
            yield self.cut(np.arange(1, count + 1) * self.length)

    def rest(self) -> Iterator[pa.RecordBatch]:
        left = len(self.ids)
        if left:
            yield self.cut(np.cumsum([1 << bit for bit in range(left.bit_length() - 1, -1, -1) if left >> bit & 1]))


def pack_along_curve(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all texts of ``docs`` (doc_id, text) into sequences of ``length`` tokens, like ones next to each other.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read. Every text is followed by one token of id 0. Returns one row per piece of
    a text: doc_id, start (tokens of the text before the piece), length, doc_tokens
    (of the whole text), sequence_id, offset (in the sequence) and ids, 32-bit
    little-endian numbers. Every token is in exactly one piece, and sequences have no
    gaps. All are full but the last few of each task, whose lengths are powers of two.

    A null text is an empty one, which has the closing token alone. Repeated rows are
    packed each time, a null doc_id is kept, other columns are ignored.
    """
    path = tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.uint16 if _token_ids(path).size <= 1 << 16 else np.uint32
        stretch = _Stretch(length, TaskContext.get().partitionId() << 33)
        for whole in batches:
            held = np.cumsum(pc.binary_length(whole.column("ids")).to_numpy() // kind().itemsize)
            first = 0
            while first < whole.num_rows:
                done = held[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(held, done + SLICE_TOKENS)))
                batch = whole.slice(first, last - first)
                ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind)
                stretch.add(batch.column("doc_id"), np.diff(held[first:last], prepend=done), ids)
                yield from stretch.full()
                first = last
        yield from stretch.rest()

    columns = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return _along_curve(docs, path).mapInArrow(pack, columns)


def packed_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack ``documents`` into sequences of 1024 tokens; each piece with a checksum instead of its ids."""
    pieces = pack_along_curve(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
