"""Exact token counts of every prefix of a text, for a byte-level BPE tokenizer.

A byte-level BPE tokenizer first cuts a text into pieces (words with their
leading space, numbers, punctuation, white space) and then encodes each piece on
its own. The number of tokens of a prefix is therefore the number up to the last
whole piece plus that of the piece's beginning:

    count(prefix) = count(pieces before) + tokens(beginning of the piece)

Going through a text once with this recurrence stores the count of every prefix.
Where to cut a text to a budget, or what any prefix costs, is then a lookup.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.sources.tables import read_table

# The split pattern of byte-level BPE tokenizers, with white space spelled out as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
# Marks the string of a special token among the pieces; a lone surrogate never occurs in UTF-8 text.
_SPECIAL = "\ud800"
# Pieces whose counts a task remembers.
REMEMBERED = 300_000
# Characters above which a piece's beginnings are counted in one pass instead of one by one.
LONG_PIECE = 32
SLICE_CHARS = 4 << 20


def _byte_letters() -> dict[str, int]:
    """The letters by which a byte-level vocabulary writes bytes: printable Latin-1 as it is, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts tokens of all prefixes of texts, with the vocabulary of a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _byte_letters()
        ranks = {bytes([b]): b for b in range(256)}
        for merge in content["model"]["merges"]:
            pair = merge.split(" ") if isinstance(merge, str) else merge
            ranks.setdefault(bytes(letters[c] for part in pair for c in part), len(ranks))
        self.encoding = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(PIECES).findall
        self.space = regex.compile(f"[{_SPACE}]+").fullmatch
        special = sorted((t["content"] for t in content["added_tokens"]), key=len, reverse=True)
        # Strings of special tokens stand for one token each, as the library reads them by default.
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.ranks, self.longest = ranks, max(map(len, ranks))
        self.known: dict[str, bytes] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}

    def count(self, text: str) -> int:
        return len(self.encoding.encode_ordinary(text))

    def whole(self, text: str) -> int:
        """Tokens of a whole text, special ones included."""
        parts = self.special.split(text)
        encode = self.encoding.encode_to_numpy
        return len(parts) - 1 + sum(len(encode(part, disallowed_special=())) for part in parts)

    def _learn(self, pieces: list[str]) -> None:
        """Remember the token counts of every beginning of each piece."""
        long = [piece for piece in pieces if len(piece) > LONG_PIECE]
        self.known.update((piece, self._long_piece(piece)) for piece in long)
        pieces = sorted(piece for piece in pieces if len(piece) <= LONG_PIECE)
        if not pieces:
            return
        # In sorted order, a piece brings only those beginnings that it doesn't share with the piece before it.
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        letters = np.array(pieces, f"U{LONG_PIECE}").view(np.uint32).reshape(len(pieces), LONG_PIECE)
        there = np.arange(LONG_PIECE) < sizes[:, None]
        shared = np.zeros_like(there)
        shared[1:] = np.logical_and.accumulate((letters[1:] == letters[:-1]) & there[:-1], axis=1)
        rows, places = np.nonzero(there & ~shared)
        counts = self._count_all([pieces[i][:n] for i, n in zip(rows.tolist(), (places + 1).tolist())])
        table = np.zeros(there.shape, np.int32)
        table[rows, places] = rows
        table = np.maximum.accumulate(table, axis=0)
        number = np.zeros(there.shape, np.int32)
        number[rows, places] = counts
        flat = number[table, np.arange(LONG_PIECE)][there].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(sizes)).tolist()
        self.known.update((piece, flat[end - 4 * len(piece) : end]) for piece, end in zip(pieces, ends))

    def _count_all(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. Words are encoded together, one a line: a line end is a token of its own between them."""
        is_word = np.fromiter((text[text[0] == " " :].isalpha() for text in texts), bool, len(texts))
        ids = self.encoding.encode_to_numpy("\n".join([*compress(texts, is_word), ""]), disallowed_special=())
        counts = np.empty(len(texts), np.int32)
        counts[is_word] = np.diff(np.flatnonzero(ids == ord("\n")), prepend=-1)[: is_word.sum()] - 1
        counts[~is_word] = [self.count(text) for text in compress(texts, ~is_word)]
        return counts

    def _long_piece(self, piece: str) -> bytes:
        """The same for one long piece, in a single pass.

        The last token of each prefix is the one token that ends there and that
        the tokenizer leaves apart from the last token before it.
        """
        data = piece.encode()
        last, counts = [0] * (len(data) + 1), [0] * (len(data) + 1)
        for end in range(1, len(data) + 1):
            for size in range(1, min(end, self.longest) + 1):
                start = end - size
                token = data[start:end]
                if token in self.ranks and (not start or self._stay_apart(data[start - last[start] : start], token)):
                    last[end], counts[end] = size, counts[start] + 1
                    break
        ends = np.cumsum([len(char.encode()) for char in piece])
        return np.array(counts, np.int32)[ends].tobytes()

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the tokenizer encodes the two tokens' joined bytes as just these two."""
        found = self.apart.get((left, right))
        if found is None:
            parts = [bytes([b]) for b in left + right]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == len(self.ranks):
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            found = self.apart[left, right] = parts == [left, right]
        return found

    def prefixes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts of all prefixes of each text, from the empty one to the whole, end to end, and where each text's begin."""
        number: dict[str, int] = defaultdict(lambda: len(number))
        codes: list[int] = []
        bounds, patches = [0], []
        for text in texts:
            at = 0
            for special in self.special.finditer(text):
                before = text[at : special.start()]
                opened = len(codes)
                codes += map(number.__getitem__, self.pieces(before))
                # Inside the special string a prefix is ordinary text that runs on from what stands before it.
                for size in range(1, len(special[0])):
                    patches.append((len(bounds) - 1, special.start() + size, opened, self.count(before + special[0][:size])))
                codes.append(number[_SPECIAL + special[0]])
                at = special.end()
            codes += map(number.__getitem__, self.pieces(text[at:] if at else text))
            bounds.append(len(codes))
        return self._assemble(list(number), np.array(codes, np.int64), np.array(bounds), patches)

    def _assemble(self, unique: list[str], codes: np.ndarray, bounds: np.ndarray, patches: list[tuple[int, int, int, int]]):
        special = [i for i, piece in enumerate(unique) if piece[0] == _SPECIAL and len(piece) > 1]
        for i in special:
            unique[i] = "x" * (len(unique[i]) - 1)
        sizes = np.fromiter(map(len, unique), np.int64, len(unique))
        if len(self.known) > REMEMBERED:
            self.known, self.apart = {}, {}
        self._learn([piece for piece in unique if piece not in self.known])
        counts = np.frombuffer(bytearray().join(map(self.known.__getitem__, unique)), np.int32)
        starts = np.cumsum(sizes) - sizes
        counts[(starts + sizes - 1)[special]] = 1
        whole = counts[starts + sizes - 1]

        # Running totals over the pieces, starting anew with each text.
        total = np.concatenate([[0], np.cumsum(whole[codes])])
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        before = total[:-1] - total[bounds[owner]]
        length = sizes[codes]
        chars = np.concatenate([[0], np.cumsum(length)])
        begins = chars[bounds] + np.arange(len(bounds))
        out = np.zeros(begins[-1], np.int32)
        own = np.ones(len(out), dtype=bool)
        own[begins[:-1]] = False
        out[own] = np.repeat(before, length) + counts[np.arange(chars[-1]) + np.repeat(starts[codes] - chars[:-1], length)]

        # A run of white space gives its last character to what follows; a prefix that ends there keeps it whole.
        opens = np.array([piece[0] in " \n" or self.space(piece[0]) is not None for piece in unique], dtype=bool)
        blank = opens.copy()
        blank[opens] = [self.space(unique[i]) is not None for i in np.flatnonzero(opens).tolist()]
        if len(codes) > 1:
            for k in np.flatnonzero(blank[codes[:-1]] & opens[codes[1:]] & (owner[:-1] == owner[1:])).tolist():
                run = unique[codes[k]] + unique[codes[k + 1]][0]
                out[chars[k + 1] + owner[k] + 1] = before[k] + self.count(run)
        for text, place, opened, count in patches:
            out[begins[text] + place] = total[opened] - total[bounds[text]] + count
        return out, begins


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Store the token count of every prefix of each text of ``docs`` (doc_id, text).

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library that every executor can read. Returns one row per input row:
    doc_id, n_bytes (UTF-8) and prefix_tokens, whose element ``i`` (from 0) is
    the number of tokens of the text's first ``i`` characters, as the library
    counts them without added tokens. A null text is an empty one: its only
    prefix has no tokens. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            texts, first = batch.column("text").fill_null(""), 0
            sizes = np.cumsum(pc.utf8_length(texts).to_numpy())
            while first < len(texts):
                done = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, done + SLICE_CHARS)))
                part = texts.slice(first, last - first)
                counts, begins = counter.prefixes(part.to_pylist())
                columns = {
                    "doc_id": batch.column("doc_id").slice(first, last - first),
                    "n_bytes": pc.binary_length(part).cast(pa.int64()),
                    "prefix_tokens": pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(counts)),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
                first = last

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, prefix_tokens array<int>")


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Characters of the longest prefix that costs at most ``budget`` tokens."""
    sizes = F.sequence(F.lit(0), F.size(prefix_tokens) - 1)
    return F.array_max(F.filter(sizes, lambda size: F.get(prefix_tokens, size) <= budget))


def token_count(text: Column, tokenizer: str) -> Column:
    """Column of each text's token count alone, for jobs that need no prefixes; a null text has none."""

    @F.arrow_udf("long")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer)
        for batch in texts:
            yield pa.array([counter.whole(text.as_py() or "") for text in batch], pa.int64())

    return run.asNondeterministic()(text)


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Token count of every row of ``documents``, and whether it is over ``limit``.

    ``tokenizer`` is the path of a vocabulary file, by default ``default_tokenizer()``.
    """
    counted = prefix_token_counts(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer())
    return counted.select(
        "doc_id", "n_bytes", F.element_at("prefix_tokens", -1).cast("long").alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
