"""Documents that share most of their word sequences (Jaccard similarity).

A document is the set of its sequences of three words. Each sequence flips one
bit of a sketch, so what two sets have in common cancels out, and two sketches
differ in no more bits than the sets have sequences apart. Similar sets have few
of those: fewer than a sketch has segments, so that one segment is equal in both.
Documents with an equal segment meet, and are then compared exactly.

How far apart similar sets can be depends on their sizes, so sets of about one
size form a band with its own number of segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from blotter import storage
from blotter.llm.columns import per_batch, texts_of
from blotter.llm.spread import among, spread_join
from blotter.operators.components import components

#: Bits of a segment that say too little to meet by: its neighbour must fit too.
WEAK = 2
EACH_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
#: The most bits that tell which keys are shared.
KEY_BITS = 1 << 25
#: An odd number whose products spread over all bits.
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, size: int = 3, at_once: int = 65_536) -> np.ndarray:
    """Hashes of the distinct sequences of `size` words, in order. ASCII letters
    count lower-cased; fewer words are one sequence, none give an empty set."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(size, len(words))
    begins, last = [0, *(ends[: len(words) - size] + 1).tolist()], ends[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    parts = [np.unique(np.array([digest(line[a:b]) for a, b in zip(begins[k:k + at_once], last[k:k + at_once], strict=True)], np.uint64))
             for k in range(0, len(begins), at_once)]
    return parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


def sketch(hashes: np.ndarray, segments: int) -> np.ndarray:
    """`segments` numbers of 64 bits, of which each hash flips one bit."""
    bit = ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32) << np.uint64(6)) | (hashes & np.uint64(63))
    odd = (np.bincount(bit.astype(np.int64), minlength=segments * 64) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view("<u8")


def apart(sizes, percent: int):
    """The most sequences that only one of two similar sets has, by the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


@cache
def band(number: int, percent: int) -> tuple[int, int]:
    """(smallest size, segments) of a band. Each is 1.3 times as wide as the one before."""
    low = 1
    for _ in range(number):
        low = low * 13 // 10 + 1
    return low, int(apart(2 * (low * 13 // 10), percent)) + 1


def _mixed(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """One number for each row of numbers."""
    mixed = first.astype(np.uint64) * ODD
    for part in others:
        mixed = (mixed ^ (mixed >> np.uint64(32)) ^ part) * ODD
    return mixed ^ (mixed >> np.uint64(32))


def meeting_keys(hashes: np.ndarray, percent: int = 90) -> np.ndarray:
    """Keys of which similar but unequal sets have one in common.

    Differences that are fewer than the segments leave, somewhere on the ring of
    segments, one segment without any that is followed by one with at most one.
    So where a segment has few bits set, and many sets share it by chance, its key
    holds the next segment too: as it is, and without each of its bits."""
    keys, number = [np.zeros(0, np.uint64)], 0
    while band(number + 1, percent)[0] <= len(hashes):
        number += 1
    while len(hashes) and 100 * len(hashes) >= percent * band(number, percent)[0]:
        segments = band(number, percent)[1]
        if segments > 1:
            values = sketch(hashes, segments)
            named = np.arange(segments) + (number << 40)
            weak = np.bitwise_count(values) <= WEAK
            keys.append(_mixed(named[~weak], values[~weak]))
            if weak.any():
                after = np.roll(values, -1)[weak, None]
                keys.append(_mixed(-named[weak], values[weak], after[:, 0]))
                row, bit = np.nonzero(after & EACH_BIT)
                keys.append(_mixed(-named[weak][row], values[weak][row], after[row, 0] ^ EACH_BIT[bit]))
        number += 1
    return np.unique(np.concatenate(keys))


def linked_sets(sets: list[np.ndarray], percent: int = 90) -> Iterator[tuple[int, int]]:
    """Links (places in `sets`) that connect all similar sets, directly or through
    others. A set that is linked once is not looked for again, so there are fewer
    links than sets. Sketches rule most pairs out before sets are compared."""
    sizes = np.array([len(s) for s in sets], np.int64)
    width = max(1, int(sizes.mean()) // 8)
    sketches = np.stack([sketch(s, width) for s in sets])
    left = np.arange(len(sets))
    while len(left):
        open_, left = [int(left[0])], left[1:]
        while open_ and len(left):
            one = open_.pop()
            differ = np.bitwise_count(sketches[left] ^ sketches[one]).sum(axis=1, dtype=np.int64)
            near = np.zeros(len(left), bool)
            for k in np.flatnonzero(differ <= apart(sizes[left] + sizes[one], percent)).tolist():
                other = int(left[k])
                both = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                if 100 * both >= percent * (sizes[one] + sizes[other] - both):
                    near[k] = True
                    open_.append(other)
                    yield one, other
            left = left[~near]


def _verified(groups: DataFrame, group: list[str], size: int, percent: int) -> DataFrame:
    """(a, b): links between the documents (node, text) of each group."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for *key, node, text in zip(*(batch[name] for name in [*group, "node", "text"]), strict=True):
                    yield tuple(k.as_py() for k in key), node.as_py(), shingles(text.as_py(), size)

        for _, members in groupby(rows(), key=lambda row: row[0]):
            _, nodes, sets = zip(*members, strict=True)
            found = [(nodes[a], nodes[b]) for a, b in linked_sets(list(sets), percent)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found, strict=True)], ["a", "b"])

    return groups.repartition(*group).sortWithinPartitions(*group).mapInArrow(links, "a bigint, b bigint")


def similar_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90, most: int = 2_000_000) -> DataFrame:
    """One row per document: doc_id, n_shingles (distinct sequences of `size`
    words) and component_id, the smallest id among the documents reachable over
    links of `percent` or more similarity, its own included.

    Documents with equal sets are one node of the search, however many there are.
    Documents that meet form groups. A group of over `most` sequences is split,
    and each pair of its parts is compared in a task of its own. Documents
    without words, null texts included, are linked with nothing. A null id keeps
    its row and is the smallest only where a component has no other."""
    def make():
        kind = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("keys", pa.list_(pa.int64()))])

        def process(texts: pa.Array) -> pa.Array:
            rows = []
            for one in texts_of(texts):
                hashes = shingles(one, size)
                digest = xxhash.xxh128_digest(hashes.tobytes()) if len(hashes) else None
                rows.append({"n": len(hashes), "digest": digest, "keys": meeting_keys(hashes, percent).view(np.int64)})
            return pa.array(rows, kind)

        return process

    spark = documents.sparkSession
    folder = storage.run_folder(spark, "similar_documents")
    set_of = per_batch(make, "struct<n: bigint, digest: binary, keys: array<bigint>>", F.col("text"))
    plain = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("set", set_of)
    plain.select("doc_id", "text", "set.*", F.monotonically_increasing_id().alias("row")).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)

    nodes = stored.where("n > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("first"), F.min("n").alias("n")).checkpoint()
    own = F.col("row") == F.col("node")
    keyed = among(stored.select("row", "keys"), F.col("row"), nodes.select("node")).select(F.col("row").alias("node"), F.explode("keys").alias("key"))
    firsts = keyed.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("count")).where("count > 1").checkpoint()
    # Few keys are shared. Most others are left out before the join, which leaves out the rest.
    place = F.pmod("key", F.lit(min(KEY_BITS, 1 + 4 * firsts.count())))
    shared = among(keyed, place, firsts.select(place.alias("place")))
    met = spread_join(shared, firsts.select("key", "first"), ["key"], sizes=firsts).select(F.col("first").alias("a"), F.col("node").alias("b"))
    found = components(met)  # without the least ones themselves
    groups = found.union(found.select("least", "least").distinct()).join(nodes.select("node", "n"), "node").checkpoint()

    parts = groups.groupBy("least").agg(F.ceil(F.sum("n") / most).cast("int").alias("parts"))
    split = spread_join(groups, parts, ["least"]).withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    tasks = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "least", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node")
    texts = tasks.join(among(stored.select("row", "text"), F.col("row"), groups.select("node")), own)
    linked = components(_verified(texts, ["least", "low", "high"], size, percent))

    joined = nodes.select("node", "digest", "first").join(linked, "node", "left").withColumn("least", F.coalesce("least", "node"))
    smallest = joined.groupBy("least").agg(F.min("first").alias("component_id"))
    found = spread_join(joined.select("least", "digest"), smallest, ["least"]).select("digest", "component_id")
    rows = spread_join(stored.select("doc_id", "row", F.col("n").alias("n_shingles"), "digest"), found, ["digest"], "left")
    return rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
