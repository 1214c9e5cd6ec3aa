"""Find benchmark text inside training text with a positional inverted index.

The index is partitioned by document. Each segment, a run of documents of a few
megabytes, stores for every word the sorted list of places where it stands.
Looking up a phrase takes the lists of its words, shifts each by the word's
place in the phrase, and intersects them from the word that is rarest in the
whole corpus to the most common one. Allowing a few words of slack in the same
intersection gives proximity matches. The index is written once and serves any
number of passes over a benchmark.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.shared import LARGE_ROWS, keep
from fuelstar.llm.words import ALPHANUMERIC, find_words, lower_ascii, text_slices, word_codes
from fuelstar.sources.tables import read_table

# Benchmark characters looked up in one pass; a larger benchmark takes several passes over the index.
PASS_CHARS = 8_000_000
# Candidate places that are held at once while lists are intersected.
CANDIDATES = 1 << 20

INDEX_SCHEMA = (
    "doc_ids array<long>, doc_starts array<long>, terms array<long>, list_starts array<int>, places array<int>"
)
MATCH_SCHEMA = (
    "segment string, document int, doc_id long, n_words long, "
    "spans array<struct<first:long,last:long>>, items array<long>, near_items array<long>"
)


def _coded_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of a text column: the codes of its words, and the number of each row's first word."""
    for data, rows in text_slices(texts):
        data = lower_ascii(data)
        starts, ends, bounds = find_words(data, rows, ALPHANUMERIC)
        yield word_codes(data, starts, ends), bounds


def _one_list(values) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def build_index(docs: DataFrame) -> DataFrame:
    """Write the positional inverted index of ``docs`` (doc_id, text): one row per segment.

    The places of ``terms[i]`` are ``places[list_starts[i]:list_starts[i + 1]]``,
    counted in words from the segment's start; document ``k`` of the segment has
    the places from ``doc_starts[k]`` to ``doc_starts[k + 1]``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, row = batch.column("doc_id").cast(pa.int64()), 0
            for codes, bounds in _coded_words(batch.column("text")):
                order = np.argsort(codes, kind="stable")
                listed = codes[order]
                first = np.flatnonzero(np.concatenate([listed[:1] == listed[:1], listed[1:] != listed[:-1]]))
                columns = {
                    "doc_ids": ids.slice(row, len(bounds) - 1),
                    "doc_starts": bounds.astype(np.int64),
                    "terms": listed[first].view(np.int64),
                    "list_starts": np.append(first, len(codes)).astype(np.int32),
                    "places": order.astype(np.int32),
                }
                yield pa.RecordBatch.from_arrays([_one_list(c) for c in columns.values()], list(columns))
                row += len(bounds) - 1

    table = docs.select("doc_id", "text").mapInArrow(run, INDEX_SCHEMA)
    return keep(table.select(F.expr("uuid()").alias("segment"), "*"), "positional-index", **LARGE_ROWS)


@dataclass
class Phrases:
    """Benchmark phrases: phrase ``i`` has the first ``lengths[i]`` words of ``words[i]``.

    ``items[i]`` is the place of its item's id in ``ids``, or -1 for an item without id.
    """

    ids: np.ndarray
    items: np.ndarray
    words: np.ndarray
    lengths: np.ndarray

    def real(self) -> np.ndarray:
        return np.arange(self.words.shape[1]) < self.lengths[:, None]


def phrases_of(items: list[tuple[int | None, str | None]], window_words: int) -> Phrases:
    """Every run of ``window_words`` words of each item; a shorter item is one phrase, one without words none."""
    ids = np.unique(np.array([i for i, _ in items if i is not None], dtype=np.int64))
    owners, words, lengths = [], [], []
    row = 0
    for codes, bounds in _coded_words(pa.array([text for _, text in items], pa.string())):
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            item, row = items[row][0], row + 1
            for start in range(first, max(last - window_words + 1, first + (last > first))):
                found = codes[start : min(start + window_words, last)]
                owners.append(-1 if item is None else int(np.searchsorted(ids, item)))
                lengths.append(len(found))
                words.append(np.pad(found, (0, window_words - len(found))))
    return Phrases(
        ids,
        np.array(owners, dtype=np.int64),
        np.array(words, dtype=np.uint64).reshape(len(words), window_words),
        np.array(lengths, dtype=np.int64),
    )


def _rare_first(index: DataFrame, phrases: Phrases) -> np.ndarray:
    """For each phrase its word offsets, from the word rarest in the corpus to the most common."""
    real = phrases.real()
    wanted = np.unique(phrases.words[real])
    shared = index.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                terms, starts = (batch.column(i).slice(row, 1).flatten().to_numpy() for i in (0, 1))
                at, known = _lookup(terms.view(np.uint64), shared.value)
                total[known] += np.diff(starts)[at[known]]
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    counts = index.select("terms", "list_starts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    often = np.zeros(len(wanted) + 1)
    for term, n in counts.toLocalIterator():  # one number per distinct word of this pass
        often[term] = n
    weight = np.where(real, often[np.searchsorted(wanted, phrases.words)], np.inf)
    return np.argsort(weight, axis=1, kind="stable")


def _lookup(listed: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in a sorted array, and which of them do."""
    if not len(listed):
        return np.zeros(wanted.shape, np.int64), np.zeros(wanted.shape, dtype=bool)
    at = np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)
    return at, listed[at] == wanted


class _Segment:
    """One segment of the index, opened for phrase search."""

    def __init__(self, row: pa.RecordBatch, phrases: Phrases, order: np.ndarray):
        read = lambda name: row.column(name).flatten().to_numpy(zero_copy_only=False)
        self.name, self.ids = row.column("segment")[0].as_py(), row.column("doc_ids").flatten()
        self.doc_starts, self.places = read("doc_starts"), read("places").astype(np.int64)
        self.phrases, self.order = phrases, order
        at, known = _lookup(read("terms").view(np.uint64), phrases.words)
        known &= phrases.real()
        starts = read("list_starts").astype(np.int64)
        self.first = np.where(known, starts[at], 0)
        self.last = np.where(known, starts[np.minimum(at + 1, len(starts) - 1)], 0)

    def document(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, place, side="right") - 1

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(phrase, start) for every place of each phrase's rarest word, in bounded portions."""
        whole = (self.last > self.first).sum(axis=1) == self.phrases.lengths
        phrase, start, held = [], [], 0
        for i in np.flatnonzero(whole).tolist():
            rarest = self.order[i, 0]
            first, last = self.first[i, rarest], self.last[i, rarest]
            for low in range(first, last, CANDIDATES):
                own = self.places[low : min(low + CANDIDATES, last)] - rarest
                phrase.append(np.full(len(own), i))
                start.append(own)
                held += len(own)
                if held >= CANDIDATES:
                    yield np.concatenate(phrase), np.concatenate(start)
                    phrase, start, held = [], [], 0
        if held:
            yield np.concatenate(phrase), np.concatenate(start)

    def intersect(self, phrase: np.ndarray, start: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Keep the starts that the lists of all other words share, give or take ``slop`` words."""
        for turn in range(1, self.phrases.words.shape[1]):
            offset = self.order[phrase, turn]
            good = turn >= self.phrases.lengths[phrase]
            rows = np.flatnonzero(~good)
            first, last = self.first[phrase[rows], offset[rows]], self.last[phrase[rows], offset[rows]]
            by_list = np.argsort(first, kind="stable")
            cuts = np.flatnonzero(np.diff(first[by_list])) + 1
            for part in np.split(by_list, cuts) if len(rows) else []:
                own, mine = self.places[first[part[0]] : last[part[0]]], rows[part]
                target = start[mine] + offset[mine]
                document = self.document(start[mine] + self.order[phrase[mine], 0])
                # A place in the text before would hide the one in this text.
                at = np.searchsorted(own, np.maximum(target - slop, self.doc_starts[document]))
                place = own[np.minimum(at, len(own) - 1)]
                good[mine] = (at < len(own)) & (place <= target + slop) & (place < self.doc_starts[document + 1])
            phrase, start = phrase[good], start[good]
        return phrase, start

    def matches(self, slop: int) -> pa.RecordBatch:
        none = [np.empty(0, np.int64)] * 2
        near = [self.intersect(*some, slop) for some in self.candidates()]
        # Every exact match is also a near one.
        exact = [self.intersect(*some, 0) for some in near] if slop else near
        near_phrase, near_start = (np.concatenate(x) for x in zip(none, *near))
        phrase, start = (np.concatenate(x) for x in zip(none, *exact))
        n = len(self.doc_starts) - 1
        owner = self.document(start)
        by_doc = np.argsort(owner, kind="stable")
        first = (start - self.doc_starts[owner])[by_doc]
        spans = pa.StructArray.from_arrays(
            [pa.array(first), pa.array(first + self.phrases.lengths[phrase[by_doc]])], ["first", "last"]
        )
        columns = {
            "segment": pa.array([self.name] * n, pa.string()),
            "document": pa.array(np.arange(n, dtype=np.int32)),
            "doc_id": self.ids,
            "n_words": pa.array(np.diff(self.doc_starts)),
            "spans": _lists(owner[by_doc], spans, n),
            "items": self._items(owner, phrase, n),
            "near_items": self._items(self.document(near_start + self.order[near_phrase, 0]), near_phrase, n),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    def _items(self, owner: np.ndarray, phrase: np.ndarray, n: int) -> pa.Array:
        pairs = np.stack([owner, self.phrases.items[phrase]], axis=1)
        pairs = np.unique(pairs[pairs[:, 1] >= 0], axis=0)
        return _lists(pairs[:, 0], pa.array(self.phrases.ids[pairs[:, 1]]), n)


def _lists(sorted_owner: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(sorted_owner, np.arange(n + 1)).astype(np.int32)), values)


def find_phrases(index: DataFrame, phrases: Phrases, slop: int) -> DataFrame:
    """Look up phrases in every segment; one row per document with the word ranges and items it matches."""
    shared = index.sparkSession.sparkContext.broadcast((phrases, _rare_first(index, phrases)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _Segment(batch.slice(row, 1), *shared.value).matches(slop)

    return index.mapInArrow(run, MATCH_SCHEMA)


def _passes(benchmark: DataFrame, window_words: int) -> Iterator[Phrases]:
    """Read the benchmark in portions of bounded size."""
    held, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        held.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= PASS_CHARS:
            yield phrases_of(held, window_words)
            held, size = [], 0
    yield phrases_of(held, window_words)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 2) -> DataFrame:
    """Mark the words of each document (doc_id, text) that repeat text of benchmark items (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    in lower case. A document word is hit when it lies in an occurrence of any
    ``window_words`` consecutive words of an item; an item with fewer words
    counts as one phrase. Returns one row per input row: doc_id, n_words, n_hit,
    items (ids with an exact occurrence, sorted), near_items (ids with a phrase
    whose words all stand within ``slop`` words of their places).

    A null or empty text has no words and no hits. An item without text matches
    nothing; an item without id marks words but is not listed. Rows with the
    same item_id are one item. Columns beyond those named are ignored.
    """
    index = build_index(docs)
    found = None
    for phrases in _passes(benchmark, window_words):
        matches = find_phrases(index, phrases, slop)
        found = matches if found is None else found.unionAll(matches)
    covered = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["last"]).alias("end"),
            (seen["n"] + F.greatest(span["last"] - F.greatest(seen["end"], span["first"]), F.lit(0))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    ids = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name))))
    return found.groupBy("segment", "document").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        covered.alias("n_hit"),
        ids("items").alias("items"),
        ids("near_items").alias("near_items"),
    ).drop("segment", "document")


def _plain_words(text: Column) -> Column:
    """The words of a text as the index sees them."""
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    return F.regexp_extract_all(F.translate(text, upper, lower), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Drop the rows of ``docs`` whose text holds any ``window_words`` consecutive words of a benchmark item.

    An item of fewer words, such as a plain "Yes.", only drops texts that consist of
    just these words. Equal texts share their verdict, so rows are told apart by a
    hash of the text and need no id.
    """
    key, words = F.xxhash64("text"), _plain_words(F.col("text"))
    whole = benchmark.where(F.size(words) >= window_words)
    found = benchmark_overlap(docs.select(key.alias("doc_id"), "text"), whole, window_words, slop=0)
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("hit_text"))
    is_short = F.size(words).between(1, window_words - 1)
    short = benchmark.where(is_short).select(F.array_join(words, " ").alias("words")).distinct()
    same = docs.where(is_short).select(key.alias("hit_text"), F.array_join(words, " ").alias("words")).join(short, "words", "left_semi")
    hit = hit.union(same.select("hit_text")).distinct()
    return docs.join(hit, F.xxhash64(docs["text"]) == hit["hit_text"], "left_anti")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every row of ``documents`` with ``benchmark`` in windows of ten words.

    ``items_sha256`` is the digest of the matched item ids, sorted as strings and joined by commas.
    """
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
