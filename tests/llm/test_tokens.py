"""Token counts, byte-level BPE and token files against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from blotter.llm import byte_bpe, token_files
from blotter.shipping import ship_package
from blotter.llm.token_counts import token_count

# Made up for the test: strings that tokenizers treat in special ways.
PARTS = ["a", "B", "é", "é", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "'re", "'LL", "1", "²", "½", "一", "Σ", "İ", "ß",
         "<|endoftext|>", "<|startoftext|>", "!", "#", "😀", "\u0000", "Ⅷ", "　", "_", "the", "word"]


def texts() -> list[str | None]:
    pick = random.Random(5)
    return [None, "", " ", "the end", "x" * 5_000, "long text, " * 8_000, *("".join(pick.choices(PARTS, k=pick.randrange(1, 40))) for _ in range(400))]


@pytest.fixture(scope="module")
def odd_texts(spark):
    ship_package(spark)
    return spark.createDataFrame([(k if k != 7 else None, t) for k, t in enumerate(texts())], "doc_id bigint, text string")


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_counts_are_the_librarys(spark, odd_texts):
    tokenizer = library("word_bpe_49k.json")
    got = odd_texts.select("text", token_count(spark, odd_texts["text"]).alias("n")).collect()
    assert [row.n for row in got] == [len(tokenizer.encode(row.text or "", add_special_tokens=False).ids) for row in got]


def test_ids_are_the_librarys_and_decode_to_the_text(odd_texts):
    ranks = byte_bpe.read_ranks()
    encoding = tiktoken.Encoding("all", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe._tokens(ranks), special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(odd_texts, ["doc_id", "text"], ranks=ranks, chunk_chars=1_000, overlap=50)).collect()
    assert len(got) == odd_texts.count()
    for row in got:
        assert row.ids == encoding.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


@pytest.mark.parametrize(("size", "overlap"), [(7, 3), (5, 5), (20, 8), (100, 1)])
def test_chunks_are_stitched_without_a_trace(size, overlap):
    encode = tiktoken.Encoding("all", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe._tokens(byte_bpe.read_ranks()), special_tokens={}).encode_ordinary
    for text in filter(None, texts()):
        text = text[:3_000]
        parts = [(at, chunk, byte_bpe.boundaries(chunk)) for at in range(0, len(text), size) for chunk in [text[at:at + size + overlap]]]
        pieces = byte_bpe.stitch(parts)
        assert "".join(pieces) == text
        assert [i for piece in pieces for i in encode(piece)] == encode(text)


def test_result_name_must_be_free(odd_texts):
    with pytest.raises(ValueError, match="ids"):
        byte_bpe.encode(odd_texts.withColumnRenamed("doc_id", "IDS"), ["IDS"])


def test_any_range_of_packed_ids_is_read_alone():
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 2**32, 5_000, dtype=np.uint64).astype(np.uint32) >> rng.integers(0, 32, 5_000).astype(np.uint32)
    levels = token_files.pack(ids)
    assert len(levels) == 4
    for start, count in [(0, 5_000), (511, 2), (512, 1), (513, 700), (4_999, 1), (17, 0), (1_030, 3_000)]:
        assert (token_files.unpack(levels, start, count) == ids[start:start + count]).all()
    assert token_files.unpack(token_files.pack(np.zeros(0, np.uint32)), 0, 0).size == 0


def test_token_files_hold_all_documents_in_order(odd_texts):
    tokenizer = library("byte_bpe_50k.json")
    want = {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for doc, text in odd_texts.collect()}
    got = sorted(token_files.write_and_read(odd_texts).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in got] == sorted(want, key=lambda doc: (doc is not None, doc or 0))
    at = 0
    for row in got:
        assert (row.start, row.n_tokens) == (at, len(want[row.doc_id]))
        assert zlib.crc32(bytes(row.ids)) == zlib.crc32(np.array(want[row.doc_id], "<u4").tobytes())
        at += row.n_tokens


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert byte_bpe.decode(byte_bpe.encode(none, ["doc_id"])).count() == 0
    assert token_files.write_and_read(none).count() == 0
    assert none.select(token_count(spark, none["text"])).count() == 0
