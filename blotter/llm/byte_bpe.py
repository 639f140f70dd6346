"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks that tasks pre-tokenise in
parallel. Two neighbours are stitched at the first boundary that both found
in their overlap: from a shared boundary on, the pattern finds the same
pre-tokens whatever came before. The pieces are then encoded. Decoding joins
the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F

from blotter.llm.columns import per_batch, texts_of

#: Splits text into pre-tokens; every rank file of this family is used with it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRE_TOKEN = regex.compile(PATTERN)
#: Characters that can change where a pre-token before them ends: a quote needs two.
LOOK_AHEAD = 2


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default byte_bpe_multi_50k.tiktoken in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _tokens(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _encoding(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_tokens(content), special_tokens={})


def boundaries(chunk: str) -> list[int]:
    """Where the pre-tokens of a chunk end, as far as what follows the chunk
    can't change them, and only behind visible characters: there a text can
    be cut and both sides encoded alone."""
    ends = accumulate(map(len, PRE_TOKEN.findall(chunk)))
    return [e for e in ends if e <= len(chunk) - LOOK_AHEAD and not chunk[e - 1].isspace()]


def stitch(parts: list[tuple[int, str, list[int]]]) -> list[str]:
    """A text cut at shared boundaries, from its overlapping chunks (start,
    chunk, boundaries) in order.

    Where two chunks share no boundary (one pre-token spans the overlap), they
    are joined and go on as one chunk."""
    pieces: list[str] = []
    at, text, ends = parts[0]
    begin = 0  # where, in `text`, the next piece begins
    for start, chunk, chunk_ends in parts[1:]:
        known = {start + e for e in chunk_ends}
        meet = next((e for e in ends if e > begin and at + e in known), None)
        if meet is None:
            text, at, begin = text[begin:] + chunk[at + len(text) - start:], at + begin, 0
            ends = boundaries(text)
        else:
            pieces.append(text[begin:meet])
            begin, at, text, ends = at + meet - start, start, chunk, chunk_ends
    return [*pieces, text[begin:]]


def _id_lists(encoded: list[np.ndarray]) -> pa.Array:
    """One list per text. Ids stay in arrays of four bytes each: as Python
    numbers, a batch of texts would take ten times the memory."""
    ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
    flat = np.concatenate([np.zeros(0, np.uint32), *encoded]).view(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def encode(documents: DataFrame, keep: list[str], text: str = "text", ranks: bytes | None = None,
           chunk_chars: int = 32_768, overlap: int = 1_024) -> DataFrame:
    """One row per document: the columns in `keep`, and `ids` (array<int>).

    Special tokens have no meaning: their strings are ordinary text. Null and
    empty texts have no ids. Texts of up to `chunk_chars` characters are one
    chunk and stay in their task; longer ones are dealt out by chunk."""
    if "ids" in map(str.lower, keep):
        raise ValueError("'ids' is the name of the result: rename that column first")
    shared = documents.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def whole():
        encode_text = _encoding(shared.value).encode_to_numpy
        return lambda texts: _id_lists([encode_text(t) for t in texts_of(texts)])

    def split():
        return lambda texts: pa.array((boundaries(t) for t in texts_of(texts)), pa.list_(pa.int32()))

    def stitched():
        encode_text = _encoding(shared.value).encode_to_numpy

        def run(batch: pa.Array) -> pa.Array:
            rows = ([(p["at"], p["chunk"], p["ends"]) for p in parts.as_py()] for parts in batch)
            return _id_lists([np.concatenate([encode_text(piece) for piece in stitch(parts)]) for parts in rows])
        return run

    rows = documents.select(F.struct(*keep).alias("kept"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars
    short = rows.where(~is_long).select("kept", per_batch(whole, "array<int>", F.col("text")).alias("ids"))
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))
    chunks = (
        rows.where(is_long)
        .select("kept", F.monotonically_increasing_id().alias("row"), "text")
        .select("kept", "row", "text", F.explode(starts).alias("at"))
        .select("kept", "row", "at", F.expr(f"substring(text, at + 1, {chunk_chars + overlap})").alias("chunk"))
        .repartition("row", "at")
        .withColumn("ends", per_batch(split, "array<int>", F.col("chunk")))
    )
    long = (
        chunks.groupBy("row")
        .agg(F.min_by("kept", "at").alias("kept"), F.sort_array(F.collect_list(F.struct("at", "chunk", "ends"))).alias("parts"))
        .select("kept", per_batch(stitched, "array<int>", F.col("parts")).alias("ids"))
    )
    return short.unionByName(long).select("kept.*", "ids")


def decode(encoded: DataFrame, ids: str = "ids", ranks: bytes | None = None) -> DataFrame:
    """`encoded` with a column `decoded` (binary): the tokens' bytes joined.
    No ids, or null, give no bytes; an unknown id is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def make():
        tokens = {rank: token for token, rank in _tokens(shared.value).items()}
        find = tokens.__getitem__

        def run(batch: pa.ListArray) -> pa.Array:
            ends, flat = batch.offsets.to_pylist(), batch.values
            return pa.array([b"".join(map(find, flat[a:b].to_numpy().tolist())) for a, b in pairwise(ends)], pa.binary())
        return run

    return encoded.withColumn("decoded", per_batch(make, "binary", F.coalesce(F.col(ids), F.array().cast("array<int>"))))
