"""Toxicity by a weighted lexicon.

Texts are folded first, so that look-alike letters and digits put in place of
letters read like the plain word. One Aho-Corasick automaton then finds all
lexicon entries (word beginnings and whole words) and the exception phrases,
inside which nothing counts. What was found, weighed and divided by the
text's length, gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from blotter.llm.columns import per_batch, texts_of

#: Labelled documents that a lexicon is learned from, at most: those with the smallest hashes.
MOST_LABELLED = 20_000
SHORTEST, LONGEST = 3, 9
#: The likelihood ratio (twice its logarithm) that an entry must reach; with
#: hundreds of thousands of words, some reach 20 by chance.
SURE = 30
TOXIC = 0.3

#: Characters that stand for a letter. i, l and 1 look alike and become one.
LOOK_ALIKES = {
    "0": "o", "1": "i", "l": "i", "|": "i", "!": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t", "8": "b",
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ӏ": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ɑ": "a",
}
#: Characters that don't show.
HIDDEN = "­​‌‍⁠﻿"
_FOLD = str.maketrans(LOOK_ALIKES | dict.fromkeys(HIDDEN) | {chr(0xFF41 + k): "i" if k == 11 else chr(0x61 + k) for k in range(26)})
_NO_LETTER = re.compile(r"[\W\d_]+")
#: These stand for a letter only where another one follows.
_MARK = re.compile(r"[!|$@]+(?![^\W_])")


def fold(text: str) -> str:
    """The text's words in plain letters, with one space around each."""
    return f" {_NO_LETTER.sub(' ', _MARK.sub(' ', text.lower()).translate(_FOLD)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """entries: weight by folded word beginning (" idi") or word (" idiot ");
    exceptions: folded phrases (" not an idiot "); slope and offset turn the
    weight per hundred words into a score."""

    entries: dict[str, float]
    exceptions: frozenset[str] = field(default_factory=frozenset)
    slope: float = 4.0
    offset: float = -4.0


class Matcher:
    """A lexicon's automaton."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.automaton = lexicon, ahocorasick.Automaton()
        for entry in lexicon.entries.keys() | lexicon.exceptions:
            self.automaton.add_word(entry, (len(entry), lexicon.entries.get(entry, 0.0), entry in lexicon.exceptions))
        self.automaton.make_automaton()

    def found(self, folded: str) -> dict[int, float]:
        """The weight of each word that the lexicon has, by where it begins."""
        if not len(self.automaton):
            return {}
        weights: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (size, weight, exception) in self.automaton.iter(folded):
            begin = end + 1 - size
            if exception:
                excused.append((begin, end))
            if weight:
                weights[begin] = max(weight, weights.get(begin, 0.0))
        for begin, end in excused:
            for at in [at for at in weights if begin <= at < end]:
                del weights[at]
        return weights

    def density(self, text: str) -> float:
        """Weight found per hundred words, as a logarithm. Short texts count
        as twenty words longer, so that one word doesn't decide alone."""
        folded = fold(text)
        weights = self.found(folded)
        return math.log1p(100 * sum(weights.values()) / (folded.count(" ") + 19)) if weights else 0.0

    def score(self, text: str) -> float:
        x = self.lexicon.slope * self.density(text) + self.lexicon.offset
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def _by_class(rows: DataFrame, make: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """(feature, toxic, clean): in how many documents of each class a feature is."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, features = (Counter(), Counter()), make()
        for batch in batches:
            for label, text in zip(batch["toxic"].to_pylist(), batch["text"], strict=True):
                seen[label].update(features(text.as_py() or ""))
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([seen[1][n] for n in names], pa.int64()), pa.array([seen[0][n] for n in names], pa.int64())], ["feature", "toxic", "clean"])

    return rows.mapInArrow(count, "feature string, toxic bigint, clean bigint").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def beginnings(text: str) -> set[str]:
    """The text's folded words, whole and cut to SHORTEST to LONGEST letters."""
    words = set(fold(text).split())
    return {f" {w[:k]}" for w in words for k in range(SHORTEST, min(len(w), LONGEST) + 1)} | {f" {w} " for w in words}


def phrases_around(lexicon: Lexicon) -> Callable[[str], set[str]]:
    """A function that gives each found word alone, and with the word before and after it."""
    matcher = Matcher(lexicon)

    def phrases(text: str) -> set[str]:
        folded, around = fold(text), set()
        for at in matcher.found(folded):
            end = folded.index(" ", at + 1)
            around.add(folded[at:end + 1])
            if at:
                around.add(folded[folded.rindex(" ", 0, at):end + 1])
            if end + 1 < len(folded):
                around.add(folded[at:folded.index(" ", end + 1) + 1])
        return around

    return phrases


def learn_lexicon(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Lexicon:
    """The lexicon that tells labelled toxic documents from the others.

    Up to MOST_LABELLED labelled documents take part, which also bounds the
    lexicon. An entry is a word, or a
    word's beginning, that toxic documents have thirty times more often than
    clean ones, in numbers that chance doesn't explain (SURE); its weight is
    the logarithm of that ratio. An
    exception is a word or pair of words around an entry that clean documents
    have at least three times and toxic ones never. Null labels don't count; a
    document with both labels counts as toxic."""
    chosen = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # At most MOST_LABELLED rows of two numbers are sent to the documents, so texts are never shuffled.
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    sizes = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({})
    often = F.log(((F.col("toxic") + 0.5) / (sizes[1] + 1)) / ((F.col("clean") + 0.5) / (sizes[0] + 1)))
    share = sizes[1] / (sizes[0] + sizes[1])
    surprise = 2 * sum(F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col("toxic") + F.col("clean")) * p))).otherwise(0) for n, p in (("toxic", share), ("clean", 1 - share)))
    telling = _by_class(rows, lambda: beginnings).withColumn("weight", often).where(surprise >= SURE).where(F.col("weight") >= math.log(30))
    entries = {row["feature"]: row["weight"] for row in telling.collect()}
    excused = _by_class(rows, lambda: phrases_around(Lexicon(entries))).where("clean >= 3 and toxic = 0")
    lexicon = Lexicon(entries, frozenset(row["feature"] for row in excused.collect()))
    measured = rows.select("toxic", density(lexicon, F.col("text")).alias("density")).collect()
    slope, offset = _logistic(np.array([row["density"] for row in measured]), np.array([row["toxic"] for row in measured], float))
    return Lexicon(lexicon.entries, lexicon.exceptions, slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (x, y), by Newton's method."""
    design, found = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge * np.eye(2), design.T @ (y - p) - ridge * found)
        found = found + np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


def density(lexicon: Lexicon, text: Column) -> Column:
    return per_batch(lambda: _each(Matcher(lexicon).density), "double", text)


def toxicity(lexicon: Lexicon, text: Column) -> Column:
    """The score of each text, 0 to 1. Null and empty texts have the score of
    a text in which nothing is found."""
    return per_batch(lambda: _each(Matcher(lexicon).score), "double", text)


def _each(judge):
    return lambda texts: pa.array(map(judge, texts_of(texts)), pa.float64())
