"""Token-id files: documents as range-coded ids in checksummed blocks.

A file is a sorted run of segments, stored as rows of a Parquet table so that
any storage Spark reaches will do.  A segment holds whole documents::

    b"TIDS" | version, documents, ids, blocks (4 x uint32)
    ids of each document (uint32 each) | digits and CRC-32 of each block (uint32 each)
    range-coder digits (uint16 each), block after block

All numbers are little-endian.  The last block is filled up with zeros.
"""

from __future__ import annotations

import struct
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tastegraph.llm.batches import ROWS, texts
from tastegraph.llm.range_coder import BLOCK, MAX_ID, checksums, decode_blocks, encode_blocks
from tastegraph.llm.vocabularies import Vocabulary, byte_letters

MAGIC, VERSION = b"TIDS", 1
LANES = 1024
END = "\0"  # stands for the end of a word
PARTS = r"\p{L}+|\p{N}|'(?:[stmd]|re|ve|ll)|[^\s\p{L}\p{N}]+"


def write_segment(documents: list[bytes]) -> bytes:
    """Code documents, each a buffer of little-endian 32-bit ids, as one segment."""
    sizes = np.array([len(d) // 4 for d in documents], "<u4")
    ids = np.frombuffer(b"".join(documents), "<u4")
    if len(ids) and ids.max() >= MAX_ID:
        raise ValueError(f"ids must be below {MAX_ID}")
    blocks = -(-len(ids) // BLOCK)
    columns = np.zeros(blocks * BLOCK, np.int64)
    columns[: len(ids)] = ids
    columns = columns.reshape(blocks, BLOCK).T
    coded = [encode_blocks(columns[:, a : a + LANES]) for a in range(0, blocks, LANES)]
    head = np.array([VERSION, len(sizes), len(ids), blocks], "<u4")
    counts = np.concatenate([np.zeros(0, np.int64), *(count for _, count in coded)]).astype("<u4")
    return b"".join([MAGIC, head.tobytes(), sizes.tobytes(), counts.tobytes(), checksums(columns).tobytes(), *(d.tobytes() for d, _ in coded)])


def read_segment(segment: bytes) -> list[bytes]:
    """The documents of a segment; a damaged block raises ValueError."""
    if segment[:4] != MAGIC:
        raise ValueError("not a token-id segment")
    version, documents, total, blocks = np.frombuffer(segment, "<u4", 4, 4).tolist()
    if version != VERSION:
        raise ValueError(f"unknown version {version}")
    sizes = np.frombuffer(segment, "<u4", documents, 20).astype(np.int64)
    counts, sums = np.frombuffer(segment, "<u4", 2 * blocks, 20 + 4 * documents).reshape(2, blocks).astype(np.int64)
    digits = np.frombuffer(segment, "<u2", -1, 20 + 4 * documents + 8 * blocks)
    ends = np.concatenate([[0], np.cumsum(counts)])
    if ends[-1] != len(digits):
        raise ValueError("the segment is cut short")
    parts = []
    for a in range(0, blocks, LANES):
        b = min(a + LANES, blocks)
        columns = decode_blocks(digits[ends[a] : ends[b]], counts[a:b])
        if (checksums(columns) != sums[a:b]).any():
            raise ValueError("a block's checksum is wrong")
        parts.append(columns.T.astype("<u4").tobytes())
    buffer = memoryview(b"".join(parts))[: 4 * total]
    stops = 4 * np.cumsum(sizes)
    return [buffer[a:b].tobytes() for a, b in zip((stops - 4 * sizes).tolist(), stops.tolist())]


def is_plain(text: str) -> bool:
    """Whether Python and the tokenizer surely agree on a text's letters: no control or unassigned characters, nothing to compose."""
    return text.isprintable() and unicodedata.is_normalized("NFC", text)


class WordEncoder:
    """Ids of a lower-casing BPE file with word ends, which drops white space.

    Word ends become a byte of their own that no plain text has, and joins to
    the letter before it first; tiktoken then merges all words of a text in one
    call.  No token spans white space, so words that aren't plain can go
    through the file's own tokenizer apart from the others.
    """

    def __init__(self, path: str):
        vocabulary = Vocabulary.read(path)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = tuple(vocabulary.special)
        self.parts = regex.compile(PARTS)
        byte = {letter: b for b, letter in enumerate(byte_letters())} | {END: 0}
        tokens = {token.replace("</w>", END): i for token, i in vocabulary.ids.items() if token not in vocabulary.special}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in tokens.items()}
        self.words = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def plain(self, text: str) -> bytes:
        words = text.replace("Σ", "σ").lower().split()
        parts = [word if word.isalpha() else END.join(self.parts.findall(word)) for word in words]
        ids = self.words.encode_ordinary(END.join([*parts, ""]))
        return struct.pack(f"<{len(ids)}I", *ids)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self.whole(text)
        text = text.replace("\n", " ")
        if is_plain(text):
            return self.plain(text)
        runs = groupby(text.split(" "), is_plain)
        return b"".join((self.plain if plain else self.whole)(" ".join(words)) for plain, words in runs)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Tokenize every text, append ``end_id`` and write token-id files to a new folder, in ascending doc_id order.

    A null text counts as empty; null doc_ids come first; equal ones keep
    their rows, next to each other.  An empty input writes no segments.
    """
    schema = pa.schema([("segment", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("content", pa.binary())])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder, segment = WordEncoder(tokenizer), TaskContext.get().partitionId() << 32
        doc_ids, documents, size = [], [], 0

        def row():
            columns = {"segment": [segment], "n_ids": [size // 4], "doc_ids": [doc_ids], "content": [write_segment(documents)]}
            return pa.RecordBatch.from_pydict(columns, schema=schema)

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                for doc_id, text in zip(part["doc_id"].to_pylist(), texts(part["text"])):
                    documents.append(encoder.encode(text) + end)
                    doc_ids.append(doc_id)
                    size += len(documents[-1])
                    if size >= 4 * BLOCK * LANES:
                        yield row()
                        segment, doc_ids, documents, size = segment + 1, [], [], 0
        if documents:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, from_arrow_schema(schema)).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token-id files: doc_id, start (ids of all documents before it) and ids (little-endian uint32)."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches):
        for batch in batches:
            for before, doc_ids, content in zip(*(batch[name] for name in ("before", "doc_ids", "content"))):
                documents = read_segment(content.as_py())
                starts = np.cumsum([0, *(len(d) // 4 for d in documents[:-1])]) + before.as_py()
                for a in range(0, len(documents), ROWS):
                    columns = {"doc_id": doc_ids.values[a : a + ROWS], "start": starts[a : a + ROWS], "ids": documents[a : a + ROWS]}
                    yield pa.RecordBatch.from_pydict(columns, schema=schema)

    files = spark.read.parquet(path)
    order = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("segment", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before"))
    return files.join(starts, "segment").select("before", "doc_ids", "content").mapInArrow(run, from_arrow_schema(schema))
