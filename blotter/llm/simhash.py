"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that may be close share two of five bit fields. Those that do
are compared bit-sliced: plane k holds bit k of every fingerprint in a group,
so one exclusive-or compares a fingerprint with the whole group, and two
carry-save counters add up all distances at once. A search ends as soon as
every distance is above the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from blotter.llm.columns import free_name, per_batch, texts_of
from blotter.operators.components import components

BITS = 64
#: The limit that two binary counters can tell: more differing bits overflow them.
RADIUS = 3
#: Close fingerprints differ in at most three of five fields, so two are equal.
FIELDS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]


def fingerprint(text: str, size: int = 3, at_once: int = 65_536) -> int:
    """Bit k is set if it is set in over half of the hashes of all runs of
    `size` words. ASCII letters count lower-cased. No words give 0, fewer than
    `size` words one hash."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(size, len(words))
    begins = np.concatenate([[0], ends[: len(words) - size] + 1]).tolist()
    last = ends[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(begins), at_once):
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(begins[k:k + at_once], last[k:k + at_once], strict=True)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(begins), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, text: str = "text", out: str = "fingerprint", size: int = 3) -> DataFrame:
    """`documents` with their fingerprints (BIGINT, the 64 bits as a signed number)."""
    def make():
        return lambda texts: pa.array(np.array([fingerprint(t, size) for t in texts_of(texts)], np.uint64).view(np.int64))

    return documents.withColumn(out, per_batch(make, "bigint", F.col(text)))


def planes(prints: np.ndarray) -> list[int]:
    """Bit k of each fingerprint, as one long number per k."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return [int.from_bytes(row.tobytes(), "little") for row in np.packbits(bits.T, axis=1, bitorder="little")]


def close_to(print_: int, by_bit: list[int], among: int) -> int:
    """The members of `among` (a set of places as bits) within RADIUS of a fingerprint."""
    ones = twos = 0
    for k, plane in enumerate(by_bit):
        differs = (among & ~plane) if print_ >> k & 1 else (among & plane)
        carry = ones & differs
        ones ^= differs
        among &= ~(twos & carry)  # a fourth differing bit
        twos ^= carry
        if not among:
            break
    return among


def group_links(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of a group that are close, directly
    or through others: each is found once, so no more than the group has."""
    values, by_bit, left = prints.tolist(), planes(prints), (1 << len(prints)) - 1
    while left:
        root = (left & -left).bit_length() - 1
        left ^= 1 << root
        open_ = [root]
        while open_ and left:
            near = close_to(values[open_.pop()], by_bit, left)
            left &= ~near
            while near:
                k = near.bit_length() - 1
                near ^= 1 << k
                open_.append(k)
                yield values[root], values[k]


def close_links(prints: DataFrame, most: int = 4_096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column
    `fingerprint`) at RADIUS or fewer differing bits.

    A large group is split into parts of about `most`, and each pair of parts
    is compared in a task of its own, so no task holds more than two parts."""
    fields = [F.shiftrightunsigned("fingerprint", at).bitwiseAND((1 << width) - 1) for at, width in FIELDS]
    keys = [F.struct(F.lit(n).alias("pair"), (fields[i] * (1 << 13) + fields[j]).alias("value")) for n, (i, j) in enumerate(combinations(range(len(FIELDS)), 2))]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    parts = keyed.groupBy("pair", "value").count().where("count > 1").select("pair", "value", F.ceil(F.col("count") / most).cast("int").alias("parts"))
    split = keyed.join(parts, ["pair", "value"]).withColumn("own", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
    tasks = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "pair", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    group = ["pair", "value", "low", "high"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in [*group, "fingerprint"]), strict=True))
        for _, members in groupby(rows, key=lambda row: row[:4]):
            found = list(group_links(np.array([m[4] for m in members], np.int64).view(np.uint64)))
            if found:
                a, b = np.array(found, np.uint64).view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return tasks.repartition(*group).sortWithinPartitions(*group).mapInArrow(links, "a bigint, b bigint")


def _linked(documents: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """doc_id, text_hash, fingerprint, component_id and least of each row: the
    least fingerprint tells components apart, also where they share an id."""
    rows = fingerprints(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), size=size)
    rows = rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint").checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = components(close_links(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    prints = prints.join(linked, "fingerprint", "left").withColumn("least", F.coalesce("least", "fingerprint"))
    smallest = prints.groupBy("least").agg(F.min("first").alias("component_id"))
    return rows.join(prints.join(smallest, "least").select("fingerprint", "component_id", "least"), "fingerprint")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (BIGINT) and component_id, the
    smallest id among all documents reachable over links of RADIUS or fewer
    differing bits, its own included.

    Documents without words share fingerprint 0 and are linked like others.
    A null id keeps its row and never is the smallest, unless its component
    has no other."""
    return _linked(documents, doc_id, text, size).select("doc_id", "fingerprint", "component_id")


def one_of_each(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3) -> DataFrame:
    """`documents` without near-duplicates: of each component the document with
    the smallest id stays. Of several rows with that id, in one component, the
    one with the smallest text hash stays, and of equal rows one."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash"))
    kept = _linked(documents, doc_id, text, size).groupBy("least").agg(first.alias("kept"))
    names = {n: free_name(documents, f"kept_{n}") for n in ("id", "hash", "copy")}
    kept = kept.select(F.coalesce("kept.doc_id", F.lit(-(1 << 63))).alias(names["id"]), F.col("kept.text_hash").alias(names["hash"])).distinct()
    keyed = documents.withColumns({names["id"]: F.coalesce(F.col(doc_id), F.lit(-(1 << 63))), names["hash"]: F.xxhash64(text)})
    copies = Window.partitionBy(names["id"], names["hash"]).orderBy(names["hash"])
    met = keyed.join(kept, [names["id"], names["hash"]], "left_semi")
    return met.withColumn(names["copy"], F.row_number().over(copies)).where(F.col(names["copy"]) == 1).select(*(F.col(f"`{c}`") for c in documents.columns))
