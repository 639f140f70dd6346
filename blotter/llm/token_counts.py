"""Token counts of texts without tokenising most of them.

A word that encodes alone as one token counts one: which vocabulary strings
do is proved once, by encoding each of them, before any text is read. Only
pre-tokens outside that set go through the merges.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from blotter.llm.columns import per_batch, texts_of
from blotter.llm.pieces import VISIBLE, Remembered, special_ids, split_specials

#: The pre-tokens of the word-level vocabulary, as its file states them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
END_OF_WORD = "</w>"


def single_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that, as a pre-token of their own, encode to
    exactly their own id."""
    from tokenizers.decoders import ByteLevel

    to_text = ByteLevel()
    names = [(to_text.decode([name.removesuffix(END_OF_WORD)]), token_id)
             for name, token_id in tokenizer.get_vocab(with_added_tokens=False).items() if name.endswith(END_OF_WORD)]
    names = [(text, token_id) for text, token_id in names if WORDS.fullmatch(text)]
    encoded = tokenizer.encode_batch([text for text, _ in names], add_special_tokens=False)
    return frozenset(text for (text, token_id), e in zip(names, encoded, strict=True) if e.ids == [token_id])


def byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write bytes with, by byte:
    visible Latin-1 characters stand for themselves, the others for the
    letters from U+0100 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(0x100) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + k) for k, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _counter(vocabulary: str, whole: frozenset[str]):
    tokenizer = Tokenizer.from_str(vocabulary)
    specials, merges, letters = list(special_ids(tokenizer)), tokenizer.model, byte_letters()

    def merged(word: str) -> int:
        if word in whole:
            return 1
        return len(merges.tokenize(word.encode().decode("latin-1").translate(letters)))

    words = Remembered(merged)

    def count(piece: str) -> int:
        # Python lower-cases a final capital sigma differently from the vocabulary's rule.
        plain = unicodedata.normalize("NFC", piece).lower() if "\u03a3" not in piece else tokenizer.normalizer.normalize_str(piece)
        return words[plain] if plain.isalpha() else sum(map(words.__getitem__, WORDS.findall(plain)))

    counts = Remembered(count)

    def total(text: str) -> int:
        return sum(1 if special else sum(map(counts.__getitem__, VISIBLE.findall(part)))
                   for part, special in split_specials(text, specials))

    return total


def token_count(spark: SparkSession, text: Column, vocabulary_path: str | None = None) -> Column:
    """Tokens (BIGINT) of each text under a word-level BPE vocabulary file.

    The count is what the `tokenizers` library gives without added begin and
    end tokens; special strings inside a text count one. Null and empty texts
    have none. The vocabulary defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    shared = spark.sparkContext.broadcast((vocabulary, single_tokens(Tokenizer.from_str(vocabulary))))

    def make():
        total = _counter(*shared.value)
        return lambda texts: pa.array(map(total, texts_of(texts)), pa.int64())

    return per_batch(make, "bigint", text)
