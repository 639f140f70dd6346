"""Token ids on disk as directly addressable codes.

Ids are split into 8-bit levels: the first level has the low byte of every
id, the next one a byte for each id that goes on, and so forth. A bitmap per
level says which ids go on, and a rank directory counts them at every 512th
place, so any range of tokens is found without decoding what comes before.

A file row is a block of whole documents in ascending order of their ids.
Blocks are written by Spark as Parquet, so a lost task leaves nothing behind.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from blotter.llm.byte_bpe import PATTERN
from blotter.llm.pieces import special_ids
from blotter.llm.token_counts import byte_letters
from blotter.storage import run_folder

STEP = 512
LEVELS = "array<struct<codes:binary,goes_on:binary,ranks:binary>>"
BLOCK = f"part bigint, before bigint, doc_ids array<bigint>, n_tokens array<bigint>, total bigint, levels {LEVELS}"
BLOCK_TYPE = pa.schema([
    ("part", pa.int64()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
    ("total", pa.int64()), ("levels", pa.list_(pa.struct([("codes", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())]))),
])


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        goes_on = rest > 255
        counts = np.add.reduceat(goes_on, np.arange(0, len(rest), STEP), dtype=np.uint32) if len(rest) else np.zeros(0, np.uint32)
        ranks = np.concatenate([[0], np.cumsum(counts)]).astype("<u4")
        levels.append({"codes": (rest & 255).astype(np.uint8).tobytes(), "goes_on": np.packbits(goes_on, bitorder="little").tobytes(), "ranks": ranks.tobytes()})
        if not goes_on.any():
            return levels
        rest = rest[goes_on] >> 8


def unpack(levels: list[dict[str, bytes]], start: int, count: int) -> np.ndarray:
    """`count` ids from place `start` on, reading only their own codes."""
    if not count:
        return np.zeros(0, np.uint32)
    level, rest = levels[0], levels[1:]
    ids = np.frombuffer(level["codes"], np.uint8, count, start).astype(np.uint32)
    step = start // STEP
    first = step * STEP
    bits = np.unpackbits(np.frombuffer(level["goes_on"], np.uint8, (start + count + 7) // 8 - first // 8, first // 8), bitorder="little")
    before = int(np.frombuffer(level["ranks"], "<u4", 1, 4 * step)[0]) + int(bits[: start - first].sum(dtype=np.int64))
    goes_on = bits[start - first: start - first + count].astype(bool)
    if goes_on.any():
        ids[goes_on] |= unpack(rest, before, int(goes_on.sum())) << 8
    return ids


@lru_cache(maxsize=2)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a `tokenizers` file as ranks: its ids follow
    the order of its merges, which is checked here."""
    model, of_letter = json.loads(vocabulary)["model"], {letter: byte for byte, letter in byte_letters().items()}
    ranks = {bytes(of_letter[c] for c in token): token_id for token, token_id in model["vocab"].items()}
    pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    made = [model["vocab"]["".join(pair)] for pair in pairs]
    if made != sorted(made):
        raise ValueError("the ids of this vocabulary don't follow its merges")
    specials = special_ids(Tokenizer.from_str(vocabulary))
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=specials)


def write(documents: DataFrame, path: str, vocabulary_path: str | None = None, end_id: int = 0,
          doc_id: str = "doc_id", text: str = "text", block_tokens: int = 250_000) -> None:
    """Write every document's ids and `end_id` under `path`, ascending by id.

    Ids are those of the `tokenizers` library without added begin and end
    tokens; special strings inside a text become their special ids. Null ids
    come first; documents that share an id stand together, in the order of
    their texts' hashes. Null and empty texts have the end id only."""
    name = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(name, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, before = _encoding(shared.value), TaskContext.get().partitionId(), 0
        ids: list[int] = []
        docs: list[int | None] = []
        sizes: list[int] = []

        def closed() -> pa.RecordBatch:
            row = {"part": part, "before": before, "doc_ids": docs, "n_tokens": sizes, "total": len(ids), "levels": pack(np.array(ids, np.uint32))}
            return pa.RecordBatch.from_pylist([row], BLOCK_TYPE)

        for batch in batches:
            for doc, value in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                begin = len(ids)
                ids += encoding.encode(value.as_py() or "", allowed_special="all")
                ids.append(end_id)
                docs.append(doc)
                sizes.append(len(ids) - begin)
                if len(ids) >= block_tokens:
                    yield closed()
                    ids, docs, sizes, before = [], [], [], before + len(ids)
        if docs:
            yield closed()

    keys = F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")
    order = "doc_id", F.xxhash64("text")
    documents.select(*keys).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(blocks, BLOCK).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under `path`: doc_id, start (ids of
    all documents before it), n_tokens, and `ids` (binary, little-endian
    unsigned 32-bit integers)."""
    stored = spark.read.schema(BLOCK).parquet(path)
    # A block knows what its own part holds before it, so only one row per part
    # (a task that wrote) is summed in one task and sent to all.
    parts = stored.groupBy("part").agg(F.sum("total").alias("in_part"))
    parts = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before_part"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, docs, sizes, levels = (batch[name][row].as_py() for name in ("part", "before", "doc_ids", "n_tokens", "levels"))
                starts = np.concatenate([[0], np.cumsum(sizes)])[:-1].astype(np.int64)
                ids = [unpack(levels, int(a), n).astype("<u4").tobytes() for a, n in zip(starts, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(docs), pa.int64()), pa.array(docs, pa.int64()), pa.array(starts + before), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids"],
                )

    found = stored.drop("total").mapInArrow(documents, "part bigint, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("before_part")).alias("start"), "n_tokens", "ids")


def write_and_read(documents: DataFrame) -> DataFrame:
    """Write `documents` under the session's shared folder and read them back."""
    path = run_folder(documents.sparkSession, "token-ids")
    write(documents, path)
    return read(documents.sparkSession, path)
