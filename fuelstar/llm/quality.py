"""Score texts for quality with attention-based multiple-instance learning.

Labels exist for whole documents, but what makes a document bad may fill only
part of it. Each document is therefore a bag of passages. A small network
encodes every passage from its character and word statistics, gated attention
(learned from the document labels alone) decides how much each passage counts,
and the weighted passage representation gives the document's score.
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
from fuelstar.llm.words import NOT_BLANK, SLICE_BYTES, find_words, lower_ascii, text_slices, word_codes
from fuelstar.sources.tables import read_table

EXAMPLES_PER_CLASS = 3000
PASSAGE_WORDS = 100

# Character kinds: 0 other symbols, 1 lower case, 2 upper case, 3 digits, 4 blanks, 5 line ends, 6 sentence marks,
# 7 non-ASCII.
_KIND = np.zeros(256, dtype=np.uint8)
for _kind, _bytes in enumerate(
    [range(97, 123), range(65, 91), range(48, 58), (9, 11, 12, 32), (10, 13), b".,;:'\"?-()", range(128, 256)], start=1
):
    _KIND[list(_bytes)] = _kind
_KINDS = 8
_FEATURES = _KINDS * _KINDS + 6


def _passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of a text column: a feature row per passage, and each document's first passage.

    A document has a passage for every ``PASSAGE_WORDS`` words; one without words has a single passage of zeros.
    """
    for data, rows in text_slices(texts, SLICE_BYTES // 2):
        starts, ends, bounds = find_words(data, rows, NOT_BLANK)
        counts = np.diff(bounds)
        passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
        firsts = np.concatenate([[0], np.cumsum(passages)])
        total = firsts[-1]
        row_of = np.repeat(np.arange(len(counts)), counts)
        passage_of = firsts[row_of] + (np.arange(len(starts)) - bounds[row_of]) // PASSAGE_WORDS

        # Shares of the pairs of neighbouring characters, by kind; no pair reaches into the next text.
        begins = np.repeat(rows[:-1], passages)
        later = np.flatnonzero(np.arange(total) != np.repeat(firsts[:-1], passages))
        begins[later] = starts[np.searchsorted(passage_of, later)]
        owner = np.repeat(np.arange(total), np.diff(np.append(begins, len(data))))
        kind = _KIND[data].astype(np.int64)
        pairs = (owner * _KINDS + kind)[:-1] * _KINDS + kind[1:]
        inner = np.ones(len(pairs), dtype=bool)
        inner[rows[(rows > 0) & (rows < len(data))] - 1] = False
        grid = np.bincount(pairs[inner], minlength=total * _KINDS**2).reshape(total, -1)
        shares = np.sqrt(grid / np.maximum(grid.sum(axis=1, keepdims=True), 1))

        # Repetition and word lengths.
        codes, size = word_codes(lower_ascii(data), starts, ends), (ends - starts).astype(float)
        same = np.zeros(len(codes))
        same[1:] = (codes[1:] == codes[:-1]) & (passage_of[1:] == passage_of[:-1])
        order = np.lexsort((codes, passage_of))
        new = np.ones(len(codes))
        new[1:] = (codes[order][1:] != codes[order][:-1]) | (passage_of[order][1:] != passage_of[order][:-1])
        summed = lambda values, where=passage_of: np.bincount(where, weights=values, minlength=total)
        n = np.maximum(np.bincount(passage_of, minlength=total), 1)
        mean = summed(size) / n
        words = [
            summed(same) / n,
            summed(new, passage_of[order]) / n,
            np.log1p(mean),
            np.log1p(np.sqrt(np.maximum(summed(size**2) / n - mean**2, 0))),
            summed(size <= 2) / n,
            np.log1p(n) / np.log1p(PASSAGE_WORDS),
        ]
        yield np.column_stack([shares, *words]).astype(np.float32), firsts


@dataclass
class QualityModel:
    """Weights of the passage encoder, the gated attention and the document classifier."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, passages: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (passages - self.mean) / self.scale, firsts)["p"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
    """Document ``i`` owns the passages from ``firsts[i]`` to ``firsts[i + 1]``."""
    sizes = np.diff(firsts)
    code = np.maximum(x @ w["encode"] + w["encode_shift"], 0)
    look, gate = np.tanh(code @ w["look"]), _sigmoid(code @ w["gate"])
    pull = (look * gate) @ w["pull"]
    pull = np.exp(pull - np.repeat(np.maximum.reduceat(pull, firsts[:-1]), sizes))
    attention = pull / np.repeat(np.add.reduceat(pull, firsts[:-1]), sizes)
    bag = np.add.reduceat(attention[:, None] * code, firsts[:-1], axis=0)
    p = _sigmoid(bag @ w["judge"] + w["judge_shift"])
    return {"code": code, "look": look, "gate": gate, "attention": attention, "bag": bag, "p": p}


def _gradients(w, x, firsts, label, weight) -> dict[str, np.ndarray]:
    """Gradients of the weighted log loss."""
    sizes, f = np.diff(firsts), _forward(w, x, firsts)
    d_logit = (f["p"] - label) * weight / weight.sum()
    d_bag = np.repeat(d_logit[:, None] * w["judge"], sizes, axis=0)
    d_attention = (d_bag * f["code"]).sum(axis=1)
    shared = np.repeat(np.add.reduceat(f["attention"] * d_attention, firsts[:-1]), sizes)
    d_pull = f["attention"] * (d_attention - shared)
    d_product = d_pull[:, None] * w["pull"]
    d_look = d_product * f["gate"] * (1 - f["look"] ** 2)
    d_gate = d_product * f["look"] * f["gate"] * (1 - f["gate"])
    d_code = f["attention"][:, None] * d_bag + d_look @ w["look"].T + d_gate @ w["gate"].T
    d_code *= f["code"] > 0
    return {
        "encode": x.T @ d_code,
        "encode_shift": d_code.sum(axis=0),
        "look": f["code"].T @ d_look,
        "gate": f["code"].T @ d_gate,
        "pull": (f["look"] * f["gate"]).T @ d_pull,
        "judge": f["bag"].T @ d_logit,
        "judge_shift": d_logit.sum(keepdims=True),
    }


def train(
    passages: np.ndarray, firsts: np.ndarray, labels: np.ndarray, weight: np.ndarray, hidden: int = 32, epochs: int = 30
) -> QualityModel:
    """Fit the network by Adam on bags of passages; the result depends only on the input."""
    random = np.random.default_rng(7)
    shapes = {"encode": (_FEATURES, hidden), "look": (hidden, 16), "gate": (hidden, 16), "pull": (16,), "judge": (hidden,)}
    w = {name: random.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()}
    w |= {"encode_shift": np.zeros(hidden), "judge_shift": np.zeros(1)}
    model = QualityModel(passages.mean(axis=0), passages.std(axis=0) + 0.01, w)
    x, sizes = (passages - model.mean) / model.scale, np.diff(firsts)
    fast, slow, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(labels)), max(len(labels) // 64, 1)):
            step += 1
            own = np.concatenate([[0], np.cumsum(sizes[batch])])
            rows = np.arange(own[-1]) + np.repeat(firsts[batch] - own[:-1], sizes[batch])
            for name, slope in _gradients(w, x[rows], own, labels[batch], weight[batch]).items():
                slope = slope + 1e-4 * w[name]
                fast[name] = 0.9 * fast[name] + 0.1 * slope
                slow[name] = 0.999 * slow[name] + 0.001 * slope**2
                w[name] -= 0.003 * (fast[name] / (1 - 0.9**step)) / (np.sqrt(slow[name] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> QualityModel | None:
    """Train on at most ``per_class`` documents of each class of ``labels`` (doc_id, quality).

    The passages of whole texts are encoded on the executors. Null labels are
    ignored. Returns None when no labelled document is left.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for passages, firsts in _passages(batch.column("text")):
                n = len(firsts) - 1
                flat = pa.ListArray.from_arrays(pa.array((firsts * _FEATURES).astype(np.int32)), pa.array(passages.ravel()))
                own = [batch.column(name).slice(row, n) for name in ("doc_id", "label", "weight")]
                yield pa.RecordBatch.from_arrays([*own, flat], ["doc_id", "label", "weight", "passages"])
                row += n

    examples = labelled_texts(docs, labels, "quality", per_class)
    bags = keep(examples.mapInArrow(encode, "doc_id long, label int, weight double, passages array<float>"), "quality-bags")
    rows = bags.orderBy("doc_id", F.xxhash64("passages")).toArrow()  # at most two classes of per_class rows
    if not rows.num_rows:
        return None
    bag = rows.column("passages").combine_chunks()
    passages = bag.flatten().to_numpy().reshape(-1, _FEATURES)
    firsts = np.concatenate([[0], np.cumsum(bag.value_lengths().to_numpy() // _FEATURES)])
    return train(passages, firsts, rows.column("label").to_numpy(), rows.column("weight").to_numpy())


def quality(text: Column, model: QualityModel | None, spark: SparkSession) -> Column:
    """Column of the quality score (0 to 1) of each text.

    A null or empty text is scored as one passage without words. Without a
    model every score is 0.5.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            if shared.value is None:
                yield pa.array(np.full(len(batch), 0.5))
            else:
                yield pa.array(np.concatenate([np.empty(0), *(shared.value.score(*part) for part in _passages(batch))]))

    return run.asNondeterministic()(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of ``documents``; a quarter of the ids is held out from learning to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
