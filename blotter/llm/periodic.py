"""Passages that repeat themselves at once: "a b c a b c a b ...".

A suffix automaton of the words holds every passage of a text, and a forest
over its states the place where each was last seen. Appending a word visits the
states of all passages that end with it, from the longest to the shortest, and
gives them the new place. States with one last place form one path of the
forest, so a visit handles whole paths, as link-cut trees do. Where the old and
the new place are no farther apart than the passage is long, the passage
follows on itself; widened both ways, it is a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from blotter.llm.columns import per_batch, texts_of

#: The fewest words that count as a run.
SHORTEST = 12
Run = tuple[int, int, int]  # start, length, period


def automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of `words`: the length of the longest passage of
    each state, the state of its longest shorter ending, and the state that
    each beginning of `words` leads to. State 0 is the empty passage."""
    steps: list[dict[int, int]] = [{}]
    longest, shorter, ways = [0], [0], []
    last = 0
    for word in words:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        shorter.append(0)
        ways.append(new)
        at, top = last, False
        while word not in steps[at]:
            steps[at][word] = new
            if at == 0:
                top = True
                break
            at = shorter[at]
        if not top:
            met = steps[at][word]
            if longest[met] > longest[at] + 1:
                split = len(steps)
                steps.append(dict(steps[met]))
                longest.append(longest[at] + 1)
                shorter.append(shorter[met])
                shorter[met] = shorter[new] = split
                while steps[at].get(word) == met:
                    steps[at][word] = split
                    if at == 0:
                        break
                    at = shorter[at]
            else:
                shorter[new] = met
        last = new
    return longest, shorter, ways


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(end, period) wherever a passage of `period` words that ends at `end`
    also stands right before itself. Each run gives at least its first one.

    A path of the forest is a splay tree ordered by length of passage; `seen`
    holds the last place of the path at the tree's root."""
    longest, up, ways = automaton(words)
    left, right, seen = [0] * len(up), [0] * len(up), [-1] * len(up)

    def lift(x: int) -> None:
        """Move x one step up in its tree."""
        p = up[x]
        g = up[p]
        if left[g] == p and g:
            left[g] = x
        elif right[g] == p and g:
            right[g] = x
        else:
            seen[x] = seen[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child:
            up[child] = p
        up[p], up[x] = x, g

    for end, state in enumerate(ways):
        below = 0
        while state:
            while (p := up[state]) and (left[p] == state or right[p] == state):
                g = up[p]
                if g and (left[g] == p or right[g] == p):
                    lift(p if (left[g] == p) == (left[p] == state) else state)
                lift(state)
            before = seen[state]
            if before >= 0 and longest[state] >= end - before:
                yield end, end - before
            if right[state]:
                seen[right[state]] = before
            right[state] = below
            below, state = state, up[state]
        seen[below] = end


def stretches(words: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """(begin, end) of the parts in which every word is in a sequence of `size`
    words that the text has twice. A run of 2 * `size` words or more is such a
    part or inside one; most texts have none, and need no further search."""
    if len(words) <= size:
        return
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ words[k:k + len(mixed)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    equal = mixed[order[1:]] == mixed[order[:-1]]
    if not equal.any():
        return
    begins = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    begins[twice] += 1
    begins[twice + size] -= 1
    edges = np.diff(np.concatenate([[0], np.cumsum(begins) > 0, [0]]).astype(np.int8))
    yield from zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), strict=True)


def runs(words: list, shortest: int = SHORTEST) -> list[Run]:
    """Every run of `words`, by start, then period: a stretch of at least
    `shortest` words and two periods that no neighbouring word prolongs."""
    numbers: dict = {}
    ids = [numbers.setdefault(word, len(numbers)) for word in words]
    found = []
    for begin, end in stretches(np.array(ids, np.int64), (shortest + 1) // 2):
        part, reached = ids[begin:end], {}
        for at, period in squares(part):
            if at <= reached.get(period, -1):
                continue
            first, last = at - period, at + 1
            while first >= 0 and part[first] == part[first + period]:
                first -= 1
            while last < len(part) and part[last] == part[last - period]:
                last += 1
            reached[period] = last - 1
            if last - first - 1 >= max(shortest, 2 * period):
                found.append((begin + first + 1, last - first - 1, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list, found: list[Run]) -> list:
    """`words` with only the first period of each run."""
    if not found:
        return words
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [word for word, inside in zip(words, np.cumsum(dropped).tolist(), strict=False) if not inside]


def periodic_runs(text: Column, shortest: int = SHORTEST) -> Column:
    """The runs of each text, array<struct<start, length, period>> counted in
    words from 0, and the text without their repeats (`collapsed`), its words
    joined by one space. Words are split at ASCII white space. A null or empty
    text has no runs and an empty `collapsed`."""
    kind = pa.struct([("runs", pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))), ("collapsed", pa.string())])

    def make():
        def process(texts: pa.Array) -> pa.Array:
            rows = []
            for one in texts_of(texts):
                words = one.encode().split()
                found = runs(words, shortest)
                rows.append({"runs": [dict(zip(("start", "length", "period"), run, strict=True)) for run in found],
                             "collapsed": b" ".join(collapse(words, found)).decode()})
            return pa.array(rows, kind)

        return process

    return per_batch(make, "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>", text)


def run_report(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): n_runs, the longest run (start,
    length, period and how many thousandths of its period it has; null without
    runs; the first of equal ones, then the one of smaller period), and digests
    of all runs and of the text without repeats."""
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
