"""Splitting text where no token can cross, and remembering what each piece gives."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

#: White space as Unicode defines it; Python's own \s also takes \x1c to \x1f.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
VISIBLE = re.compile(f"[^{WHITE}]+")


class Remembered(dict):
    """What `find` gives for a piece, kept for short pieces up to `most` of them."""

    def __init__(self, find: Callable[[str], object], most: int = 200_000, longest: int = 40):
        super().__init__()
        self.find, self.most, self.longest = find, most, longest

    def __missing__(self, piece: str):
        value = self.find(piece)
        if len(piece) <= self.longest and len(self) < self.most:
            self[piece] = value
        return value


def split_specials(text: str, specials: list[str]) -> Iterator[tuple[str, bool]]:
    """The text cut around the special strings: (part, whether it is one)."""
    if not any(s in text for s in specials):
        yield text, False
        return
    longest_first = sorted(specials, key=len, reverse=True)
    for k, part in enumerate(re.split(f"({'|'.join(map(re.escape, longest_first))})", text)):
        if part:
            yield part, k % 2 == 1


def special_ids(tokenizer) -> dict[str, int]:
    """The strings that a `tokenizers` tokenizer takes out of a text whole."""
    found = {}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        if token.lstrip or token.rstrip or token.single_word or token.normalized:
            raise ValueError(f"{token.content!r} matches by rules that are not supported here")
        found[token.content] = token_id
    return found
