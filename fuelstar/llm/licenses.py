"""Find licence texts inside documents, word by word, with coverage and position.

The word triples of every longer licence template are thinned out by winnowing: of
each few neighbouring triples only the one with the smallest code is kept. These
fingerprints form an inverted index in which every triple of a document is
looked up. Where some match, the template is aligned with the words around the
place, allowing a band of insertions, omissions and changed words. Where more than
a band's width was inserted or left out, the stretches before and after it are found
apart; those that follow each other in the template as they do in the text are one match.

Some templates differ from others by a name or a number alone. Such words must stand
in the text exactly; only the rest of a template may be changed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.license_texts import Template, license_templates
from fuelstar.llm.words import ALPHANUMERIC, code_of, find_words, lower_ascii, text_slices, word_codes
from fuelstar.sources.tables import read_table

TRIPLE = 3
# Of so many neighbouring triples of a longer template one is indexed.
WINNOW = 4
# Templates of up to so many words keep every triple. In longer ones six words in a row, which hold
# an indexed triple, stay as they are even where 15 % of the words are changed.
SHORT = 50
# Words that an alignment may gain or lose on its way.
BAND = 12
# A stretch of a long template counts from this share of its words on.
STRETCH = 0.03
# Ways to write a word of a name.
SPELLINGS = {"license": ("license", "licence"), "version": ("version", "v")}
SPAN_TYPE = "struct<start:long,end:long>"
MATCH_TYPE = f"array<struct<license:string,coverage:double,start:long,end:long,spans:array<{SPAN_TYPE}>>>"


def _triples(codes: np.ndarray) -> np.ndarray:
    """One code for every run of three words."""
    if len(codes) < TRIPLE:
        return np.empty(0, np.uint64)
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    return (a * np.uint64(3) + b) * np.uint64(0x9E3779B97F4A7C15) ^ (c + (b >> np.uint64(7)))


def _winnow(triples: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest triple of every ``window`` neighbours."""
    if len(triples) <= window:
        return np.array([triples.argmin()]) if len(triples) else np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(triples, window)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


@dataclass
class TemplateIndex:
    """Winnowed fingerprints (sorted) with the template and word place of each, and the templates' words."""

    names: list[str]
    words: list[np.ndarray]
    prints: np.ndarray
    template: np.ndarray
    place: np.ndarray
    phrases: list[list[list[np.ndarray]]]

    @classmethod
    def of(cls, templates: list[Template]) -> TemplateIndex:
        names, words, prints = [], [], []
        for name, text, _ in templates:
            for data, rows in text_slices(pa.array([text])):
                data = lower_ascii(data)
                starts, ends, _ = find_words(data, rows, ALPHANUMERIC)
                codes = word_codes(data, starts, ends)
            triples = _triples(codes)
            kept = _winnow(triples, 1 if len(codes) <= SHORT else WINNOW)
            prints += [(int(triples[at]), len(names), int(at)) for at in kept]
            names.append(name)
            words.append(codes)
        prints.sort()
        code, template, place = zip(*prints)
        spelled = lambda word: np.array([code_of(way) for way in SPELLINGS.get(word, (word,))], np.uint64)
        phrases = [[[spelled(word) for word in re.findall("[a-z0-9]+", p.lower())] for p in t.phrases] for t in templates]
        return cls(names, words, np.array(code, np.uint64), np.array(template), np.array(place), phrases)

    def named(self, template: int, words: np.ndarray) -> bool:
        """Whether ``words`` hold every phrase that tells the template from others."""
        for phrase in self.phrases[template]:
            begins = np.arange(len(words) - len(phrase) + 1)
            for i, ways in enumerate(phrase):
                begins = begins[np.isin(words[begins + i], ways)]
            if not len(begins):
                return False
        return True

    def candidates(self, triples: np.ndarray) -> Iterator[tuple[int, int]]:
        """(template, place where it would begin) for every group of nearby fingerprint hits."""
        first = np.searchsorted(self.prints, triples)
        at = np.flatnonzero(self.prints[np.minimum(first, len(self.prints) - 1)] == triples)
        count = np.searchsorted(self.prints, triples[at], side="right") - first[at]
        hit = np.arange(count.sum()) + np.repeat(first[at] - np.cumsum(count) + count, count)
        pairs = np.stack([self.template[hit], np.repeat(at, count) - self.place[hit]], axis=1)
        # With 15 % of its words changed, a long template still keeps a fortieth as many triples as words.
        needed = np.array([len(words) // 50 for words in self.words])
        lines = np.sort((pairs[:, 0] << 40) + pairs[:, 1])
        line = (pairs[:, 0] << 40) + pairs[:, 1]
        near = np.searchsorted(lines, line + BAND, side="right") - np.searchsorted(lines, line - BAND)
        last = (-1, 0)
        for template, begin in np.unique(pairs[near >= needed[pairs[:, 0]]], axis=0).tolist():
            if template != last[0] or begin - last[1] > BAND // 2:
                last = (template, begin)
                yield last


def align(template: np.ndarray, words: np.ndarray, begin: int, least: float = 0) -> tuple[int, int, int]:
    """Align a template with ``words`` near ``begin``: (matched words, first word, word after the last).

    A matching word scores 2; a changed, missing or extra word costs 1. Only
    places up to ``BAND`` words off the diagonal through ``begin`` take part.
    The search ends early once ``least`` matches are out of reach.
    """
    # Score, matches and start share one number, so that a maximum picks the best of all three at once.
    score, match, offsets = 1 << 42, 1 << 21, np.arange(2 * BAND + 1)
    padded = begin - BAND
    row, best, end = np.full(len(offsets) + 1, -score), 0, 0
    for i, word in enumerate(template):
        at = padded + i + offsets
        inside = (at >= 0) & (at < len(words))
        same = inside & (words[np.clip(at, 0, len(words) - 1)] == word)
        start = i + offsets
        stepped = np.maximum(row[:-1], start) + np.where(same, 2 * score + match, -score)
        stepped = np.maximum(np.where(inside, stepped, -score), row[1:] - score)
        row[:-1] = np.maximum.accumulate(stepped + offsets * score) - offsets * score
        top = int(row[:-1].argmax())
        if row[top] > best:
            best, end = int(row[top]), int(at[top]) + 1
        if i % 16 == 15 and max(best % score, int((row % score).max())) // match + len(template) - 1 - i < least:
            break
    return best % score // match, padded + best % match, end


@dataclass
class Match:
    """A template's matched words and the stretches of the document that hold them, as (first word, end word)."""

    template: int
    matched: int
    spans: list[tuple[int, int]]


def _stretches(words: np.ndarray, index: TemplateIndex, coverage: float) -> Iterator[Match]:
    """Whole matches, and chains of stretches that follow each other in text and template."""
    begins: dict[int, list[int]] = {}
    for template, begin in index.candidates(_triples(words)):
        begins.setdefault(template, []).append(begin)
    for template, places in begins.items():
        text = index.words[template]
        # In a short template a few words in a row mean little, so it is only looked for in one piece.
        least = coverage if len(text) <= SHORT else STRETCH
        found = []
        for begin in places:
            matched, first, end = align(text, words, begin, int(least * len(text)))
            if matched >= least * len(text):
                found.append((first, end, matched, first - begin, end - begin))
        chain = None
        for first, end, matched, opens, closes in sorted(set(found)):
            if chain and first < chain.spans[-1][1]:
                continue
            if chain and matched < coverage * len(text) and opens >= reached - BAND:
                chain.matched += matched
                chain.spans.append((first, end))
            else:
                if chain:
                    yield chain
                chain = Match(template, matched, [(first, end)])
            reached = closes
        if chain:
            yield chain


def _find(words: np.ndarray, index: TemplateIndex, coverage: float) -> list[Match]:
    """The licences in one document in their order; of overlapping ones the fullest."""
    found = []
    for match in _stretches(words, index, coverage):
        inside = np.concatenate([words[first:end] for first, end in match.spans])
        if match.matched >= coverage * len(index.words[match.template]) and index.named(match.template, inside):
            found.append(match)
    kept: list[Match] = []
    for match in sorted(found, key=lambda m: (-m.matched, -m.matched / len(index.words[m.template]), m.spans, m.template)):
        if all(end <= a or first >= b for other in kept for a, b in other.spans for first, end in match.spans):
            kept.append(match)
    return sorted(kept, key=lambda match: match.spans)


def licenses(text: Column, templates: list[Template], coverage: float = 0.85) -> Column:
    """Column of the licences found in each text: name, matched share of the template, and characters from start to end.

    ``spans`` has one entry, or one for each stretch if something long was inserted.
    ``templates`` have at least three words each. Words are
    compared with A-Z in lower case and without punctuation. A null or empty text has no licences.
    """
    index = TemplateIndex.of(templates)

    @F.arrow_udf(MATCH_TYPE)
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            out = []
            for data, rows in text_slices(batch):
                lower = lower_ascii(data)
                starts, ends, bounds = find_words(lower, rows, ALPHANUMERIC)
                codes = word_codes(lower, starts, ends)
                triples = _triples(codes)
                known = np.flatnonzero(np.isin(triples, index.prints))
                hit = set((np.searchsorted(bounds, known, side="right") - 1).tolist())
                for row in range(len(rows) - 1):
                    matches = _find(codes[bounds[row] : bounds[row + 1]], index, coverage) if row in hit else []
                    # Characters are counted by their first bytes.
                    chars = np.cumsum(data[rows[row] : rows[row + 1]] & 0xC0 != 0x80) if matches else None
                    where = lambda byte: int(chars[byte - rows[row] - 1]) if byte > rows[row] else 0
                    found = []
                    for match in matches:
                        first = bounds[row]
                        spans = [{"start": where(starts[first + a]), "end": where(ends[first + b - 1])} for a, b in match.spans]
                        found.append({
                            "license": index.names[match.template],
                            "coverage": min(1.0, match.matched / len(index.words[match.template])),
                            "start": spans[0]["start"],
                            "end": spans[-1]["end"],
                            "spans": spans,
                        })
                    out.append(found)
            place = [("start", pa.int64()), ("end", pa.int64())]
            item = pa.struct([("license", pa.string()), ("coverage", pa.float64()), *place, ("spans", pa.list_(pa.struct(place)))])
            yield pa.array(out, pa.list_(item))

    return run.asNondeterministic()(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences declared in each row of ``documents``: how many, their names, and where each stands."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", licenses(F.col("text"), license_templates()).alias("matches"))
    return found.select(
        "doc_id",
        F.size("matches").alias("n_matches"),
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )
