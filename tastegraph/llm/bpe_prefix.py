"""Byte-pair encoding by dynamic programming over prefixes.

Merging pairs until none is left gives every prefix of a word one encoding,
and that encoding ends in one token.  Given the last tokens of all shorter
prefixes, a token that ends at a position is the right one exactly if it
starts the word or is compatible with the last token before it.  Walking the
last tokens backwards then yields the ids, without merging anything.
"""

from __future__ import annotations

import re
from array import array

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import map_slices, texts
from tastegraph.llm.vocabularies import WORDS, Remembered, Vocabulary, byte_letters, id_lists

NEVER = 1 << 40
TWO_SPACES = re.compile(r"\s \s|\s \Z")
AT_SPACES = re.compile(r"(?<=\S)(?= )|(?= \S)")


class PrefixEncoder:
    """Encodes texts with a byte-level vocabulary; ids come as little-endian 32-bit buffers."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self.special = vocabulary.special
        self.special_split = vocabulary.special_split()
        self.split = regex.compile(WORDS)
        self.letters = dict(enumerate(byte_letters()))
        self.rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(vocabulary.merges)}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(vocabulary.merges):
            self.parts.setdefault(ids[a + b], (ids[a], ids[b], rank))
        self.length = {i: len(token) for token, i in ids.items()}
        self.suffixes = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in self.parts:
                self.suffixes.add_word(token, (i, len(token)))
        self.suffixes.make_automaton()
        self.edges = [Remembered(lambda token, side=side: self.edge(token, side)) for side in (0, 1)]
        self.compatible = Remembered(lambda pair: self.stays_apart(*pair))
        self.words = Remembered(self.word)
        self.after_space = Remembered(lambda chunk: self.chunk(" " + chunk))

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens at one edge (0 left, 1 right) while ``token`` is merged together, each with the rank that ends it."""
        found, until = [(token, NEVER)], NEVER
        while token in self.parts:
            until = self.parts[token][2]
            token = self.parts[token][side]
            found.append((token, until))
        return found[::-1]

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether merging never joins anything across the border of two neighbours.

        Both sides grow in order of rank.  Among equal ranks the leftmost pair
        is merged first, hence the strict and the loose comparison.
        """
        a, b = self.edges[1][left], self.edges[0][right]
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            joined = self.rank.get((x, y), NEVER)
            if joined < x_ends and joined <= y_ends and joined < NEVER:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def word(self, word: str) -> bytes:
        """Ids of one word of the split pattern."""
        letters = word.encode().decode("latin-1").translate(self.letters)
        last, compatible = [], self.compatible
        for end, (token, length) in self.suffixes.iter(letters):
            if end == len(last) and (end < length or compatible[last[end - length], token]):
                last.append(token)
        ids, at = array("i"), len(last) - 1
        while at >= 0:
            ids.append(last[at])
            at -= self.length[last[at]]
        ids.reverse()
        return ids.tobytes()

    def chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split.findall(chunk)))

    def encode(self, text: str) -> bytes:
        """Ids of a text.  A space next to a non-space always starts a word or ends one, so texts are cut there."""
        parts = self.special_split.split(text) if self.special else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
            elif TWO_SPACES.search(part):
                found += map(self.chunk, AT_SPACES.split(part))
            elif part:
                first, *rest = part.split(" ")
                found.append(self.chunk(first))
                found += map(self.after_space.__getitem__, rest)
        return b"".join(found)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text and the text they decode to.

    Returns doc_id, ids (array of int) and decoded, one row per input row.  A
    null text counts as empty and has no ids.  Special tokens in a text become
    their own ids.  ``tokenizer`` is the path of a byte-level BPE file that
    every executor can read.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    def make():
        vocabulary = Vocabulary.read(tokenizer)
        encoder, tokens = PrefixEncoder(vocabulary), pa.array(vocabulary.token_bytes(), pa.binary())

        def run(batch):
            ids = id_lists([encoder.encode(text) for text in texts(batch["text"])])
            joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), b"")
            return {"doc_id": batch["doc_id"], "ids": ids, "decoded": [t.decode("utf-8", "replace") for t in joined.to_pylist()]}

        return run

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make, schema)
