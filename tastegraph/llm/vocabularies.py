"""Readers for tokenizer files (JSON with a BPE vocabulary and merges)."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED, LONGEST_CACHED = 700_000, 48


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in order.
    """
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    letter = {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letter[b] for b in range(256)]


@dataclass
class Vocabulary:
    """Ids by token, merges in order of their rank, and special tokens' ids."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in content["added_tokens"]})

    def token_bytes(self) -> list[bytes]:
        """What each id decodes to, for byte-level vocabularies."""
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        size = 1 + max([*self.ids.values(), *self.special.values()])
        found = [b""] * size
        for token, i in self.ids.items():
            found[i] = bytes(map(byte.__getitem__, token))
        return [*found] if not self.special else [self._special_bytes().get(i, t) for i, t in enumerate(found)]

    def _special_bytes(self) -> dict[int, bytes]:
        return {i: token.encode() for token, i in self.special.items()}

    def special_split(self) -> re.Pattern:
        """Splits a text at its special tokens and keeps them (longest first)."""
        return re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")" if self.special else r"(?!)")


class Remembered(dict):
    """Values of a function by argument.

    Keeps at most CACHED of them, and none of a word longer than
    LONGEST_CACHED, of which texts without spaces are full.
    """

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        length = len(key) if isinstance(key, (str, bytes)) else 0
        if length <= LONGEST_CACHED and len(self) < CACHED:
            self[key] = value
        return value


def id_lists(buffers: list[bytes]) -> pa.Array:
    """Little-endian 32-bit id buffers as an array of integer lists."""
    offsets = np.cumsum([0, *map(len, buffers)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(buffers), "<i4")))
