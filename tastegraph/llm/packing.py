"""Pack documents into training sequences of bounded length, in their order.

Sequences may be cut where a document or a sentence ends.  The cuts minimise
padding plus a price for every cut inside a document, over all ways to cut.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import map_slices, texts
from tastegraph.llm.vocabularies import WORDS, Vocabulary

SENTENCE_PRICE = 8
FORCED_PRICE = 64
SEQUENCE_PRICE = 8
LONGEST_GAP = 128


def cut_places(ends: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, and the price of each.

    ``ends`` are the positions after sentences.  Where none comes for more
    than LONGEST_GAP tokens, places inside the sentence are offered at a
    higher price.
    """
    places = np.union1d(ends, doc_ends)
    gaps = np.diff(places, prepend=0)
    wide = np.flatnonzero(gaps > LONGEST_GAP)
    if len(wide):
        count = (gaps[wide] - 1) // LONGEST_GAP
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + 1
        inside = np.repeat(places[wide] - gaps[wide], count) + step * LONGEST_GAP
        places = np.union1d(places, inside)
    prices = np.full(len(places), FORCED_PRICE)
    prices[np.isin(places, ends)] = SENTENCE_PRICE
    prices[np.isin(places, doc_ends)] = 0
    return places, prices


def best_cuts(places: np.ndarray, prices: np.ndarray, length: int) -> list[int]:
    """Ends of the cheapest sequences that cover everything up to the last place.

    A sequence costs its padding up to ``length``; one whose size is a power of
    two needs none.  The open starts within reach are kept in a queue whose
    costs rise, so its head is the best start for every next end.
    """
    at, price = [0, *places.tolist()], [0, *prices.tolist()]
    powers = [1 << k for k in range(length.bit_length()) if 1 << k < length]
    index = {p: i for i, p in enumerate(at)}
    cost, back = [0] * len(at), [0] * len(at)
    queue: deque[int] = deque()
    for j in range(1, len(at)):
        here = at[j]
        added = cost[j - 1] + at[j - 1]
        while queue and cost[queue[-1]] + at[queue[-1]] >= added:
            queue.pop()
        queue.append(j - 1)
        while here - at[queue[0]] > length:
            queue.popleft()
        best = queue[0]
        least = cost[best] + at[best] + length - here
        for power in powers:
            i = index.get(here - power)
            if i is not None and cost[i] < least:
                best, least = i, cost[i]
        cost[j], back[j] = least + price[j] + SEQUENCE_PRICE, best
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents in packed sequences.

    Every document becomes its token ids and ``end_id``; a null text counts as
    empty and has the end only.  Documents keep their order within a partition
    of the input.  One row per piece: doc_id, start (ids of the document before
    it), ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset (position in the sequence).  Sequences hold at most ``length`` ids.
    An empty input gives no rows.  Rows with equal or null doc_id are packed
    one by one.  ``tokenizer`` is the path of a byte-level BPE file whose ids
    follow the order of its merges.
    """
    if length < LONGEST_GAP:
        raise ValueError(f"length must be at least {LONGEST_GAP}")
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())]
    fields += [("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]

    def make():
        vocabulary = Vocabulary.read(tokenizer)
        tokens = vocabulary.token_bytes()
        ranks = {tokens[i]: i for i in vocabulary.ids.values()}
        encoding = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=vocabulary.special)
        ends_sentence = np.array([token.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n")) for token in tokens])
        next_sequence = TaskContext.get().partitionId() << 40

        def run(batch):
            nonlocal next_sequence
            found = [np.array(encoding.encode(text, allowed_special="all") + [end_id], "<u4") for text in texts(batch["text"])]
            doc_ends = np.cumsum([len(ids) for ids in found])
            stream = np.concatenate(found)
            cuts = np.array(best_cuts(*cut_places(np.flatnonzero(ends_sentence[stream]) + 1, doc_ends), length))
            stops = np.union1d(cuts, doc_ends)
            starts = np.concatenate([[0], stops[:-1]])
            doc, sequence = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(cuts, starts, "right")
            sizes = np.diff(doc_ends, prepend=0)
            buffer = memoryview(stream.tobytes())
            columns = {
                "doc_id": batch["doc_id"].take(pa.array(doc)),
                "start": starts - (doc_ends - sizes)[doc],
                "ids": [buffer[4 * a : 4 * b].tobytes() for a, b in zip(starts.tolist(), stops.tolist())],
                "doc_tokens": sizes[doc],
                "sequence_id": sequence + next_sequence,
                "offset": starts - np.concatenate([[0], cuts])[sequence],
            }
            next_sequence += len(cuts)
            return columns

        return run

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make, pa.schema(fields))
