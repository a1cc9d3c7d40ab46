"""Subword ids from a public tokenizer's rank file."""

from __future__ import annotations

import base64
import os
import re

import tiktoken

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
WIDE_GAP = re.compile(r" \s")
PIECE = 20_000
REMEMBERED = 300_000
RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_file(path: str | None = None) -> str:
    """``path``, or the byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Subword -> id, read on the driver; a few hundred kilobytes that tasks can be sent."""
    with open(rank_file(path), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Subwords:
    """Tokenizer of one task, made from the ranks on first use."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._encoding = None
        self._sizes: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_encoding": None, "_sizes": {}}

    def count(self, text: str) -> int:
        """``len(encode(text))``, remembering the sizes of words.

        A blank and what follows it up to the next blank are encoded alike wherever they
        stand, unless more white space follows the blank.
        """
        if WIDE_GAP.search(text) or text.endswith(" "):
            return len(self.encode(text))
        first, *words = text.split(" ")
        total, sizes = len(self.encode(first)), self._sizes
        for word in words:
            size = sizes.get(word)
            if size is None:
                size = len(self.encode(" " + word))
                if len(sizes) < REMEMBERED and len(word) < 40:
                    sizes[word] = size
            total += size
        return total

    def encode(self, text: str) -> list[int]:
        """Ids of whole ``text``.

        Long texts are encoded in pieces cut before a blank that follows a word, where a
        subword starts anyway; only words of over ``PIECE`` characters are cut inside.
        """
        if self._encoding is None:
            self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN,
                                               mergeable_ranks=self.ranks, special_tokens={})
        if len(text) <= PIECE:
            return self._encoding.encode_ordinary(text)
        ids, start = [], 0
        while start < len(text):
            end = start + PIECE
            if end < len(text):
                cut = text.rfind(" ", start + 1, end)
                while cut > 0 and (text[cut - 1].isspace() or text[cut + 1].isspace()):
                    cut = text.rfind(" ", start + 1, cut)
                end = cut if cut > 0 else end
            ids += self._encoding.encode_ordinary(text[start:end])
            start = end
        return ids
