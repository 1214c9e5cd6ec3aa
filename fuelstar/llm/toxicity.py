"""Score texts for toxicity by their nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over the terms that
tell the two labels apart. Terms are words and the beginnings of words, so that
every form of an insult counts. The examples lie in an inverted index cut into
blocks; each block keeps every word's largest weight, which bounds the cosine of
any example inside. A block is opened only for texts whose bound beats their
k-th best neighbour so far, so the neighbours found are exact. Their votes,
weighted by closeness, are calibrated on the examples themselves, each scored
without itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.examples import in_fold, labelled_texts
from fuelstar.llm.shared import keep
from fuelstar.llm.simhash import fingerprint
from fuelstar.llm.words import ALPHANUMERIC, find_words, lower_ascii, text_slices, word_codes
from fuelstar.sources.tables import read_table

EXAMPLES_PER_CLASS = 4000
TERMS = 512
NEIGHBOURS = 15
BLOCK = 64
# Lengths, in bytes, of the word beginnings that are terms beside whole words.
STEMS = (4, 5, 6, 7, 8)

SCORE_TYPE = "struct<score:double,evidence:array<struct<doc_id:long,cosine:double,label:int>>>"


def _terms(texts: pa.Array) -> Iterator[tuple[int, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """Per slice of a text column: its number of rows, and (row, term code) pairs in several portions."""
    for data, rows in text_slices(texts):
        data = lower_ascii(data)
        starts, ends, bounds = find_words(data, rows, ALPHANUMERIC)
        owner = np.repeat(np.arange(len(rows) - 1), np.diff(bounds))

        def portions(data=data, starts=starts, ends=ends, owner=owner):
            yield owner, word_codes(data, starts, ends)
            for size in STEMS:
                longer = np.flatnonzero(ends - starts > size)
                # A beginning must not end inside a character.
                longer = longer[data[starts[longer] + size] & 0xC0 != 0x80]
                yield owner[longer], word_codes(data, starts[longer], starts[longer] + size)

        yield len(rows) - 1, portions()


def _counts(texts: pa.Array, terms: np.ndarray) -> Iterator[np.ndarray]:
    """Per slice of a text column: how often each row has each of the (sorted) terms."""
    for n, portions in _terms(texts):
        counts = np.zeros(n * len(terms), np.int64)
        for owner, codes in portions if len(terms) else []:
            at = np.minimum(np.searchsorted(terms, codes), len(terms) - 1)
            known = terms[at] == codes
            counts += np.bincount(owner[known] * len(terms) + at[known], minlength=len(counts))
        yield counts.reshape(n, len(terms))


def _term_labels(examples: DataFrame) -> DataFrame:
    """(code, toxic, clean): in how many examples of each label a term occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, row = batch.column("label").to_numpy(), 0
            for n, portions in _terms(batch.column("text")):
                for owner, codes in portions:
                    order = np.lexsort((owner, codes))
                    codes, owner = codes[order], owner[order]
                    new = np.ones(len(codes), dtype=bool)
                    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
                    codes, toxic = codes[new], labels[row + owner[new]].astype(np.int64)
                    found, first = np.unique(codes, return_index=True)
                    ones = np.add.reduceat(toxic, first) if len(first) else np.empty(0, np.int64)
                    every = np.diff(np.append(first, len(codes)))
                    columns = {"code": found.view(np.int64), "toxic": ones, "clean": every - ones}
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))
                row += n

    counted = examples.select("text", "label").mapInArrow(run, "code long, toxic long, clean long")
    return counted.groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _telling_terms(examples: DataFrame, n_terms: int) -> np.ndarray:
    """The terms with the strongest tie to either label, by the chi-square statistic of their occurrence."""
    total = examples.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not min(total):
        return np.empty(0, np.uint64)
    toxic, clean = (float(n) for n in total)
    a, b = F.col("toxic"), F.col("clean")
    gap = a * (F.lit(clean) - b) - b * (F.lit(toxic) - a)
    spread = (a + b) * (F.lit(toxic + clean) - a - b) * (toxic * clean / (toxic + clean))
    # Chance alone exceeds 10.83 once in a thousand terms.
    best = (
        _term_labels(examples)
        .withColumn("tie", F.try_divide(gap * gap, spread))
        .where("tie > 10.83")
        .orderBy(F.desc("tie"), "code")
        .limit(n_terms)
    )
    found = best.agg(F.max("tie")).first()[0]
    # Terms far weaker than the best one stay out: they mostly come from one text with many near copies.
    strong = best.where(F.col("tie") >= (found or 0) / 20).collect()
    return np.sort(np.array([row.code for row in strong], np.int64).view(np.uint64))


def _document_frequency(docs: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of documents, and of those with each term, over the whole table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            seen[-1] += batch.num_rows
            for counts in _counts(batch.column(0), terms):
                seen[:-1] += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["term", "n"])

    out = np.zeros(len(terms) + 1, np.int64)
    for row in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row.term] = row.n
    return int(out[-1]), out[:-1]


@dataclass
class NearestExamples:
    """A block-max inverted index of labelled examples with calibrated votes."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]
    bounds: np.ndarray
    rate: float
    slope: float = 1.0
    shift: float = 0.0

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def neighbours(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Example numbers and cosines of the k nearest examples with a positive cosine; absent ones have cosine 0."""
        best = np.zeros((len(vectors), k))
        who = np.full((len(vectors), k), -1)
        reach = vectors @ self.bounds
        for b in np.argsort(-reach.max(axis=0, initial=0), kind="stable").tolist():
            rows = np.flatnonzero(reach[:, b] > best[:, -1])
            if not len(rows):
                continue
            terms, weights = self.blocks[b]
            scores = vectors[np.ix_(rows, terms)] @ weights
            scores = np.concatenate([best[rows], scores], axis=1)
            names = np.concatenate([who[rows], np.tile(np.arange(weights.shape[1]) + b * BLOCK, (len(rows), 1))], axis=1)
            order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            best[rows], who[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
        return np.where(best > 0, who, -1), best

    def raw(self, who: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """Weighted share of toxic votes; the base rate counts as one faint vote, so a text without neighbours gets it."""
        found = who >= 0
        if not found.any():
            return np.full(len(who), self.rate)
        weight = np.where(found, cosine**4 * self.votes[who], 0)
        return ((weight * self.labels[who]).sum(axis=1) + 0.01 * self.rate) / (weight.sum(axis=1) + 0.01)

    def calibrated(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * _logit(raw) + self.shift)))


def _logit(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 0.001, 0.999)
    return np.log(share / (1 - share))


def _calibrate(raw: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through (raw, label), by Newton's method with a weak pull to (1, 0)."""
    x = np.stack([_logit(raw), np.ones(len(raw))], axis=1)
    fit, start = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weight * (p - labels)) + (fit - start)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2)
        fit = fit - np.linalg.solve(curve, slope)
    return max(float(fit[0]), 0.05), float(fit[1])


def fit_nearest_examples(
    docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS, n_terms: int = TERMS
) -> NearestExamples:
    """Index at most ``per_class`` examples of each label of ``labels`` (doc_id, toxic) among ``docs`` (doc_id, text).

    Copies of an example count once. Term frequencies are counted over all of
    ``docs``. Null labels are ignored.
    """
    found = labelled_texts(docs, labels, "toxic", per_class).withColumn("print", fingerprint(F.col("text")))
    examples = keep(found.dropDuplicates(["print", "label"]).drop("print"), "toxicity-examples")
    terms = _telling_terms(examples, n_terms)
    total, with_term = _document_frequency(docs, terms)
    idf = np.log((total + 1) / (with_term + 1)) if total else np.ones(len(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [pa.array(list(c), pa.list_(pa.int32())) for c in map(lambda c: c.astype(np.int32), _counts(batch.column("text"), terms))]
            columns = [batch.column(n) for n in ("doc_id", "label", "weight")]
            yield pa.RecordBatch.from_arrays([*columns, pa.concat_arrays(parts)], ["doc_id", "label", "weight", "counts"])

    table = examples.mapInArrow(count, "doc_id long, label int, weight double, counts array<int>")
    rows = table.toArrow()  # at most two classes of per_class rows
    read = lambda name: rows.column(name).to_numpy()
    ids, is_toxic, weight = read("doc_id"), read("label").astype(float), read("weight")
    rate = (is_toxic @ weight + 0.5) / (weight.sum() + 1)
    vectors = _unit(np.log1p(np.array(rows.column("counts").to_pylist(), float).reshape(len(ids), len(terms))) * idf)
    # Examples led by the same term share blocks, which keeps the bounds tight; those without terms come last.
    order = np.lexsort((ids, vectors.argmax(axis=1) if len(terms) else ids, ~vectors.any(axis=1)))
    vectors, ids, is_toxic, weight = vectors[order], ids[order], is_toxic[order], weight[order]
    indexed = vectors[vectors.any(axis=1)]
    blocks, bounds = [], [np.zeros((len(terms), 0))]
    for first in range(0, len(indexed), BLOCK):
        block = indexed[first : first + BLOCK].T
        used = np.flatnonzero(block.any(axis=1))
        blocks.append((used, block[used]))
        bounds.append(block.max(axis=1, keepdims=True))
    model = NearestExamples(terms, idf, ids, is_toxic, weight, blocks, np.hstack(bounds), rate)
    if len(ids):
        who, cosine = model.neighbours(vectors, NEIGHBOURS + 1)
        own = who == np.arange(len(ids))[:, None]
        own[~own.any(axis=1), -1] = True
        shape = (len(ids), NEIGHBOURS)
        raw = model.raw(who[~own].reshape(shape), cosine[~own].reshape(shape))
        model.slope, model.shift = _calibrate(raw, is_toxic, weight / weight.mean())
    return model


def _unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def toxicity(text: Column, model: NearestExamples, spark: SparkSession, evidence: int = 3) -> Column:
    """Column of the toxicity score (0 to 1) of each text and its nearest examples as evidence.

    A null or empty text, like any text without telling terms, gets the
    calibrated base rate and no evidence.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(SCORE_TYPE)
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in texts:
            scores, shown, sizes = [np.empty(0)], [], []
            for counts in _counts(batch, model.terms):
                who, cosine = model.neighbours(model.vectors(counts), NEIGHBOURS)
                scores.append(model.calibrated(model.raw(who, cosine)))
                there = who[:, :evidence] >= 0
                shown.append((who[:, :evidence][there], cosine[:, :evidence][there]))
                sizes.append(there.sum(axis=1))
            who, cosine = (np.concatenate([s[i] for s in shown] or [np.empty(0, np.int64)]) for i in range(2))
            items = pa.StructArray.from_arrays(
                [pa.array(model.ids[who].astype(np.int64)), pa.array(cosine.astype(float)), pa.array(model.labels[who].astype(np.int32))],
                ["doc_id", "cosine", "label"],
            )
            offsets = np.concatenate([[0], *map(np.atleast_1d, sizes)]).cumsum().astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(pa.array(offsets), items)], ["score", "evidence"]
            )

    return run.asNondeterministic()(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of ``documents``; a third of the ids is held out from learning to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = fit_nearest_examples(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model, spark).alias("x")).select(
        "doc_id", "held_out", "x.score", (F.col("x.score") >= 0.7).cast("int").alias("predicted"), "x.evidence"
    )
