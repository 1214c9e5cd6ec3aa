"""Score texts by masked pseudo-likelihood: how well each word fits between its neighbours.

A small network sees the two words before and the two after a masked word and
predicts the masked one. The sum over a text of the log-probability of each of
its words is the text's score; fluent text scores higher per word than scrambled
or foreign text.

A word is predicted in two steps, first its class and then the word within the
class, so a word costs two short lists of outputs instead of one for the whole
vocabulary. Rare words are predicted as groups; a rare word's probability is that of
its group times the word's share of the group.

Everything is learned from the whole table. The vocabulary comes from the word
counts of all texts and grows with the number of different words. Training runs in rounds over disjoint shares of the texts:
every task trains a copy of the network on the texts of its partition, and the
copies are averaged in a tree, so no step holds more than a few of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.shared import keep
from fuelstar.llm.words import ALPHANUMERIC, find_words, lower_ascii, text_slices, word_codes
from fuelstar.sources.tables import read_table

# Token 0 stands for the space outside a text, the next ones for frequent words, the last for groups of rare words.
RARE = 64
# Frequent words for every doubling of the number of different words; time a word grows as slowly.
FREQUENT = 16
HIDDEN = 24
OFFSETS = (-2, -1, 1, 2)
ROUNDS = 2
BATCH = 1024
# Copies of the network that are averaged at once.
FAN_IN = 32

SLICE_SCHEMA = (
    "doc_ids array<long>, n_tokens array<long>, log_probs array<double>, "
    "rare array<long>, rare_starts array<int>, rare_places array<int>"
)


def _shapes(tokens: int) -> dict[str, tuple[int, ...]]:
    """Shapes of the weights. Tokens are in order of frequency, and each run of ``size`` of them is a class."""
    size = max(1, math.isqrt(max(0, tokens - 1)) + 1)
    classes = -(-tokens // size)
    return {
        "inner": (len(OFFSETS), tokens, HIDDEN), "shift": (HIDDEN,),
        "class": (HIDDEN, classes), "class_prior": (classes,),
        "word": (classes, HIDDEN, size), "word_prior": (classes, size),
    }


def _codes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for data, rows in text_slices(texts):
        data = lower_ascii(data)
        starts, ends, bounds = find_words(data, rows, ALPHANUMERIC)
        yield word_codes(data, starts, ends), bounds


def count_words(docs: DataFrame) -> DataFrame:
    """(code, n): how often each word occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, _ in _codes(batch.column(0)):
                words, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["code", "n"])

    return docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class WindowModel:
    """The frequent words (sorted codes with their tokens), how many words each rare group has, and the weights."""

    words: np.ndarray
    tokens: np.ndarray
    group_sizes: np.ndarray
    weights: dict[str, np.ndarray]

    def encode(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts with two outside tokens around each, and the places of the words."""
        tokens = 1 + len(self.words) + (codes % np.uint64(RARE)).astype(np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
            tokens = np.where(self.words[at] == codes, self.tokens[at], tokens)
        places = np.arange(len(codes)) + 2 + 2 * np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        padded = np.zeros(len(codes) + 2 * len(bounds) + 2, np.int64)
        padded[places] = tokens
        return padded, places


def _hidden(w: dict[str, np.ndarray], padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What the words around each place say about it."""
    return np.tanh(w["shift"] + sum(w["inner"][i][padded[places + off]] for i, off in enumerate(OFFSETS)))


def _choices(w: dict[str, np.ndarray], tokens: np.ndarray) -> Iterator[tuple]:
    """The choices that lead to ``tokens``: of the class for all of them, then of the word for those of each class.

    Yields (rows, wanted output of each, name of the weights, class or ``...``).
    """
    classes, words = np.divmod(tokens, w["word_prior"].shape[1])
    yield slice(None), classes, "class", ...
    order = np.argsort(classes.astype(np.int16), kind="stable")
    bounds = np.searchsorted(classes[order], np.arange(len(w["word"]) + 1))
    for i in np.flatnonzero(np.diff(bounds)).tolist():
        rows = order[bounds[i] : bounds[i + 1]]
        yield rows, words[rows], "word", i


def _outputs(w: dict[str, np.ndarray], hidden: np.ndarray, name: str, part) -> np.ndarray:
    """Scores of all outputs of one choice, the largest of each row being zero."""
    scores = hidden @ w[name][part]
    scores += w[f"{name}_prior"][part]
    scores -= scores.max(axis=1, keepdims=True)
    return scores


def log_probabilities(w: dict[str, np.ndarray], padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log-probability of the token at each place given its neighbours."""
    out = np.zeros(len(places))
    for first in range(0, len(places), 8 * BATCH):
        part = places[first : first + 8 * BATCH]
        hidden, sums = _hidden(w, padded, part), out[first : first + 8 * BATCH]
        for rows, wanted, name, choice in _choices(w, padded[part]):
            scores = _outputs(w, hidden[rows], name, choice)
            own = scores[np.arange(len(wanted)), wanted]
            sums[rows] += own - np.log(np.exp(scores, out=scores).sum(axis=1))
    return out


def _train(w: dict[str, np.ndarray], batches: Iterator[pa.RecordBatch], model: WindowModel, rate: float) -> int:
    """Improve the weights in place, masking each word once (Adam); returns the number of words."""
    fast, slow = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = seen = 0
    for batch in batches:
        for codes, bounds in _codes(batch.column(0)):
            if not len(codes):
                continue
            padded, places = model.encode(codes, bounds)
            random = np.random.default_rng(int(codes[0]))
            places = random.permutation(places)
            seen += len(places)
            for first in range(0, len(places), BATCH):
                part = places[first : first + BATCH]
                hidden = _hidden(w, padded, part)
                slopes, back = {n: np.zeros_like(w[n]) for n in ("class", "class_prior", "word", "word_prior")}, np.zeros_like(hidden)
                for rows, wanted, name, choice in _choices(w, padded[part]):
                    error = _outputs(w, hidden[rows], name, choice)
                    np.exp(error, out=error)
                    error /= error.sum(axis=1, keepdims=True)
                    error[np.arange(len(wanted)), wanted] -= 1
                    error /= len(part)
                    back[rows] += error @ w[name][choice].T
                    slopes[name][choice] = hidden[rows].T @ error
                    slopes[f"{name}_prior"][choice] = error.sum(axis=0)
                back *= 1 - hidden**2
                inner = np.empty_like(w["inner"])
                for i, off in enumerate(OFFSETS):
                    cells = padded[part + off][:, None] * HIDDEN + np.arange(HIDDEN)
                    inner[i] = np.bincount(cells.ravel(), back.ravel(), inner[i].size).reshape(inner[i].shape)
                slopes |= {"inner": inner, "shift": back.sum(axis=0)}
                step += 1
                for name, slope in slopes.items():
                    fast[name] += 0.1 * (slope - fast[name])
                    slow[name] += 0.01 * (slope**2 - slow[name])
                    size = np.sqrt(slow[name] / (1 - 0.99**step)) + 1e-6
                    w[name] -= rate * fast[name] / (1 - 0.9**step) / size
    return seen


def _pack(w: dict[str, np.ndarray]) -> bytes:
    return np.concatenate([w[name].ravel() for name in _shapes(0)]).astype(np.float32).tobytes()


def _unpack(packed: bytes, tokens: int) -> dict[str, np.ndarray]:
    flat, out, at = np.frombuffer(packed, np.float32), {}, 0
    for name, shape in _shapes(tokens).items():
        size = int(np.prod(shape))
        out[name], at = flat[at : at + size].reshape(shape).copy(), at + size
    return out


def _average(copies: pa.Table) -> pa.Table:
    seen = copies.column("seen").to_numpy()
    total = sum(n * np.frombuffer(w, np.float32).astype(float) for n, w in zip(seen, copies.column("weights").to_pylist()))
    mean = (total / seen.sum()).astype(np.float32).tobytes()
    return pa.table({"copy": [copies.column("copy")[0].as_py() // FAN_IN], "seen": [int(seen.sum())], "weights": pa.array([mean], pa.binary())})


def train_model(docs: DataFrame, counts: DataFrame) -> WindowModel:
    """Learn vocabulary and network from all texts of ``docs`` (text) and their word counts (code, n)."""
    frequent = counts.orderBy(F.desc("n"), "code").limit(FREQUENT * counts.count().bit_length()).collect()
    codes = np.array([row.code for row in frequent], np.int64).view(np.uint64)
    order = np.argsort(codes)
    sizes = np.zeros(RARE)
    for group, n in counts.groupBy(F.col("code").bitwiseAND(F.lit(RARE - 1))).agg(F.sum("n")).collect():
        sizes[group] = n
    np.subtract.at(sizes, (codes % np.uint64(RARE)).astype(np.int64), [row.n for row in frequent])
    # Before training the network knows how frequent each word is.
    share = 0.5 + np.concatenate([[0], [row.n for row in frequent], sizes])
    random = np.random.default_rng(11)
    shapes = _shapes(len(share))
    weights = {name: random.normal(0, 0.05, shape).astype(np.float32) for name, shape in shapes.items()}
    # Outputs without a token are never wanted.
    table = np.full(shapes["word_prior"], 1e-9)
    table.flat[: len(share)] = share
    weights["class_prior"] = np.log(table.sum(axis=1) / share.sum()).astype(np.float32)
    weights["word_prior"] = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)
    model = WindowModel(codes[order], order + 1, sizes, weights)

    schema = "copy long, seen long, weights binary"
    for turn in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], turn: int = turn, shared=shared) -> Iterator[pa.RecordBatch]:
            weights = {name: value.copy() for name, value in shared.value.weights.items()}
            seen = _train(weights, batches, shared.value, 0.01 / (1 + turn))
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([0]), pa.array([seen]), pa.array([_pack(weights)], pa.binary())], ["copy", "seen", "weights"]
                )

        texts = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        copies = keep(texts.mapInArrow(run, schema).withColumn("copy", F.spark_partition_id().cast("long")), "networks")
        left = (copies.agg(F.max("copy")).first()[0] or 0) + 1
        while left > 1:
            groups = copies.groupBy(F.floor(F.col("copy") / FAN_IN).alias("group"))
            copies = groups.applyInArrow(_average, schema)
            left = -(-left // FAN_IN)
        for row in copies.collect():  # one averaged network, or none where no text has words
            model = replace(model, weights=_unpack(row.weights, len(share)))
    return model


def _one_list(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def pseudo_likelihood(docs: DataFrame, model: WindowModel, counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, log_prob) of each row of ``docs``: its words and the sum of their log-probabilities.

    ``counts`` are the word counts (code, n) that the model was trained with; a
    word that is not among them counts as half an occurrence. A null or empty
    text has no words and the sum 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        sizes = np.log(np.maximum(model.group_sizes, 0.5))
        for batch in batches:
            ids, first = batch.column("doc_id").cast(pa.int64()), 0
            for codes, bounds in _codes(batch.column("text")):
                padded, places = model.encode(codes, bounds)
                each, group = log_probabilities(model.weights, padded, places), padded[places] - 1 - len(model.words)
                is_rare = group >= 0
                each[is_rare] -= sizes[group[is_rare]]
                row, n = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), len(bounds) - 1
                rare, rare_places = np.unique(codes[is_rare].view(np.int64), return_inverse=True)
                columns = {
                    "doc_ids": ids.slice(first, n),
                    "n_tokens": np.diff(bounds),
                    "log_probs": np.bincount(row, weights=each, minlength=n).astype(float),
                    "rare": rare,
                    "rare_starts": np.append(0, np.cumsum(is_rare))[bounds].astype(np.int32),
                    "rare_places": rare_places.astype(np.int32),
                }
                yield pa.RecordBatch.from_arrays([_one_list(c) for c in columns.values()], list(columns))
                first += n

    def add_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, n_tokens, sums, starts, places, found = (
                    batch.column(name).slice(i, 1).flatten()
                    for name in ("doc_ids", "n_tokens", "log_probs", "rare_starts", "rare_places", "found")
                )
                code, n = (column.to_numpy() for column in found.flatten())
                each = np.log(n[np.argsort(code)])[places.to_numpy()]
                row = np.repeat(np.arange(len(ids)), np.diff(starts.to_numpy()))
                sums = sums.to_numpy() + np.bincount(row, weights=each, minlength=len(ids))
                yield pa.RecordBatch.from_arrays([ids, n_tokens, pa.array(sums)], ["doc_id", "n_tokens", "log_prob"])

    slices = docs.select("doc_id", "text").mapInArrow(score, SLICE_SCHEMA)
    slices = keep(slices.select(F.monotonically_increasing_id().alias("slice"), "*"), "scored-slices")
    # A word is looked up once for each slice of texts, so no word is a large group.
    wanted = slices.select("slice", F.explode("rare").alias("code")).join(counts, "code", "left")
    known = F.struct("code", F.coalesce(F.col("n").cast("double"), F.lit(0.5)).alias("n"))
    found = wanted.groupBy("slice").agg(F.collect_list(known).alias("found"))
    return slices.drop("rare").join(found, "slice", "left").mapInArrow(add_shares, "doc_id long, n_tokens long, log_prob double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every row of ``documents`` under a network trained on all of them.

    ``mean_log_prob`` is null for a text without words.
    """
    docs = read_table(spark, data_dir, "documents")
    counts = keep(count_words(docs), "word-counts")
    scored = pseudo_likelihood(docs, train_model(docs, counts), counts)
    return scored.withColumn("mean_log_prob", F.try_divide("log_prob", "n_tokens"))
