"""Finding benchmark passages inside documents.

All benchmark items go into one Aho-Corasick automaton as consecutive blocks
of seven words. Thirteen words in a row hold one such block whole wherever
they begin, so every shared run of thirteen words has a seed; the run is then
followed to both sides word by word. A text is scanned once, and hits are
given as places in the original text. Items that are too many for one automaton
go into several, which scan the texts one after the other.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from blotter.llm.columns import per_batch, texts_of

WINDOW = 13
SEED = 7
#: Bytes of benchmark text in one automaton, which is sent to every task. A longer item has one to itself.
MOST_BYTES = 16_000_000
#: ASCII letters and digits and everything beyond ASCII make words.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_LETTERS = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
_PLAIN = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b in _LETTERS else 0x20 for b in range(256))
FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<bigint>,spans:array<struct<begin:int,end:int>>>"


def words_of(text: str | None) -> list[str]:
    """The lower-cased words; each character of the result is one UTF-8 byte."""
    return (text or "").encode().translate(_PLAIN).decode("latin-1").split(" ") if text else []


class Passages:
    """The automaton over all items, and the search in one text."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.items = [(item_id, words) for item_id, text in items if (words := [w for w in words_of(text) if w])]
        seeds: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, words) in enumerate(self.items):
            size = SEED if len(words) >= WINDOW else len(words)
            for at in range(0, len(words) - size + 1, size):
                seeds[f" {' '.join(words[at:at + size])} "].append((k, at))
        self.automaton = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.automaton.add_word(seed, (seed.count(" ") - 1, places))
        self.automaton.make_automaton()

    def find(self, text: str, before: dict | None = None) -> dict:
        """What `find_passages` gives for a text. before: what others found in it."""
        words = [w for w in words_of(text) if w]
        hits = list(self.automaton.iter(f" {' '.join(words)} ")) if self.items else []
        if not hits:
            return before or {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
        marked, found = bytearray(len(words)), set()
        if before and before["spans"]:
            marked, found = marks_of(text, before["spans"]), set(before["items"])
        followed: dict[tuple[int, int], int] = {}  # (item, shift between item and text) -> where its last run ended
        at, behind = 0, 0
        line = f" {' '.join(words)} "
        for end, (size, places) in hits:
            at += line.count(" ", behind, end)  # words that end before the seed's last space
            behind = end
            for k, inside in places:
                item_id, item = self.items[k]
                begin, shift = at - size, at - size - inside
                if followed.get((k, shift), 0) > begin:
                    continue
                low, high = begin, at
                while low > max(0, shift) and words[low - 1] == item[low - 1 - shift]:
                    low -= 1
                while high < min(len(words), shift + len(item)) and words[high] == item[high - shift]:
                    high += 1
                followed[k, shift] = high
                if high - low >= min(WINDOW, len(item)):
                    marked[low:high] = b"\1" * (high - low)
                    found.add(item_id)
        return {"n_words": len(words), "n_hit": sum(marked), "items": sorted(x for x in found if x is not None), "spans": spans(text, marked)}


def spans(text: str, marked: bytearray) -> list[dict[str, int]]:
    """Runs of marked words as (begin, end) in code points of the text."""
    if not any(marked):
        return []
    places = [m.span() for m in WORD.finditer(text)]
    return [{"begin": places[m.start()][0], "end": places[m.end() - 1][1]} for m in re.finditer(b"\1+", marked)]


def marks_of(text: str, runs: list[dict[str, int]]) -> bytearray:
    """A mark for each word of the text: whether it lies in one of the runs that `spans` gave."""
    ends = iter(runs)
    run, marked = next(ends), bytearray()
    for word in WORD.finditer(text):
        while run and run["end"] <= word.start():
            run = next(ends, None)
        marked.append(bool(run and run["begin"] <= word.start()))
    return marked


def parts_of(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> Iterator[list[tuple[int | None, str | None]]]:
    """The distinct items in parts of up to MOST_BYTES, one part at a time; at least one."""
    part, size = [], 0
    for row in benchmark.select(F.col(item_id).cast("bigint"), text).distinct().toLocalIterator():
        own = len((row[1] or "").encode())
        if part and size + own > MOST_BYTES:
            yield part
            part, size = [], 0
        part.append(tuple(row))
        size += own
    yield part


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "passages") -> DataFrame:
    """`documents` with a struct column `out`: n_words, n_hit (words inside a
    shared run), items (ids of the benchmark items found) and spans (the runs
    as begin and end characters of the original text). A column that has this
    name already is replaced.

    A run is `WINDOW` words in a row, or a whole item that has fewer. Null and
    empty texts have no words. A null item id marks words but isn't listed."""
    found = None
    for part in parts_of(benchmark):
        if found is None:
            found = documents.withColumn(out, _search(part, documents, F.col(text)))
        else:  # a checkpoint between two parts, so that no task holds two automatons
            found = found.checkpoint()
            found = found.withColumn(out, _search(part, documents, F.col(text), F.col(out)))
    return found


def _search(items: list[tuple[int | None, str | None]], documents: DataFrame, *columns: Column) -> Column:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def make():
        passages = Passages(shared.value)
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
                          ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])
        return lambda texts, *before: pa.array(map(passages.find, texts_of(texts), *(column.to_pylist() for column in before)), kind)

    return per_batch(make, FOUND, *columns)


def is_contaminated(found: Column) -> Column:
    """True where at least a twentieth of the words lie in benchmark passages."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
