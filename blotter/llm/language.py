"""Language identification by rank-order profiles.

A profile is a list of the most frequent letter n-grams, most frequent first.
A text gets the language whose profile its own is closest to: the distance
adds up how far each of the text's n-grams is out of place.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from blotter.llm.columns import per_batch, texts_of

UNKNOWN = "und"
PROFILE = 300
LONGEST = 3
#: Characters of short texts that are counted at once. A longer text is counted alone.
TOGETHER = 1_000_000
#: n-grams are numbers: 21 bits for each character, the last one lowest.
_CHAR = 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the lower-case letter it stands for, or a space."""
    table = np.full(0x110000, 0x20, np.int64)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            low = letter.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngrams(text: str) -> np.ndarray:
    """All runs of one to LONGEST letters, word begins and ends included as spaces."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[0x20], codes, [0x20]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0x20) | (codes[:-1] != 0x20)])]
    space = codes == 0x20
    pairs = (codes[:-1] << _CHAR) | codes[1:]
    triples = (pairs[:-1] << _CHAR) | codes[2:]
    return np.concatenate([codes[~space], pairs, triples[~space[1:-1]]])


def top(grams: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """The most frequent n-grams; of equally frequent ones the lower number first."""
    return grams[np.lexsort((grams, -counts))[:most]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", most: int = PROFILE) -> dict[str, list[int]]:
    """Each language's profile over all its texts. Null texts and languages don't count."""
    def count(batches):
        known: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        held: dict[str, list[str]] = {}

        def add(language: str) -> None:
            grams, counts = np.unique(ngrams("\n".join(held.pop(language))), return_counts=True)
            if language in known:
                old, before = known[language]
                grams, where = np.unique(np.concatenate([old, grams]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([before, counts])).astype(np.int64)
            known[language] = grams, counts

        size = 0  # characters held, of all languages
        for batch in batches:
            for language, value in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                one = value.as_py()
                if size + len(one) > TOGETHER:
                    for other in list(held):
                        add(other)
                    size = 0
                held.setdefault(language, []).append(one)
                size += len(one)
        for language in list(held):
            add(language)
        for language, (grams, counts) in known.items():
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams)), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counted = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= most)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def language(profiles: dict[str, list[int]], text: Column) -> Column:
    """A struct (lang, score) for each text. The score is the best language's
    share of all closeness, 0 to 1. Texts without a letter, and null, are `und`
    with score 0; of equally close languages the first by name wins."""
    def make():
        names = sorted(profiles)
        every = np.unique(np.concatenate([np.array(profiles[n], np.int64) for n in names])) if names else np.zeros(0, np.int64)
        places = np.full((len(names), len(every)), -1)
        for k, name in enumerate(names):
            places[k, np.searchsorted(every, profiles[name])] = np.arange(len(profiles[name]))
        most = max(map(len, profiles.values()), default=0)

        def judge(value: str) -> dict:
            grams, counts = np.unique(ngrams(value), return_counts=True)
            own = top(grams, counts, most)
            if not names or not len(grams):
                return {"lang": UNKNOWN, "score": 0.0}
            at = np.minimum(np.searchsorted(every, own), len(every) - 1)
            ranks = np.where(every[at] == own, places[:, at], -1)
            out_of_place = np.where(ranks < 0, most, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
            close = 1 - out_of_place / (most * len(own))
            best = int(close.argmax())
            return {"lang": names[best], "score": float(close[best] / close.sum()) if close.sum() > 0 else 1 / len(names)}

        kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        return lambda texts: pa.array([judge(t) if t else {"lang": UNKNOWN, "score": 0.0} for t in texts_of(texts)], kind)

    return per_batch(make, "struct<lang:string,score:double>", text)
