"""Every text job over a small folder of tables, against plain Python versions of what it returns."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tastegraph.llm import chat, jobs, quality, toxicity

WORD = re.compile("[^\x20\x09-\x0D]+")
BASE_SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def invented_texts() -> list[str | None]:
    """Made-up texts: plain prose, repeated rows, credentials, odd spacing and scripts."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(150)]
    texts = [" ".join(draw.choices(words, k=draw.randint(40, 300))) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", None, "", " \n\t", "É é 日本語 🙂", "Same\nSame\n\n" * 30, "a b c " * 60]
    texts += ["é password = 'hunter2hunter2' AKIA" + "Z9" * 9 + " " + "0f" * 14, "token: abc", "API_KEY=abcdef, apikey:ghijkl0 " + texts[2]]
    return texts


TEXTS = dict(enumerate(invented_texts(), 10))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en", ("web", "book", None)[i % 3], len(text or "")) for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 == 0), int(i % 5 == 0)) for i in TEXTS if i % 2 == 0]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def rows_of(result):
    rows = {row.doc_id: row for row in result.collect()}
    assert set(rows) == set(TEXTS)
    return rows


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(jobs.tokenizer(name)).encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def signed_hash(*values: str | int) -> int:
    """Spark's xxhash64 of a word, or of several 64-bit integers, of which each seeds the next."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value.encode() if isinstance(value, str) else value.to_bytes(8, "little", signed=True), seed)
    return seed - (1 << 64) if seed >> 63 else seed


def buckets(text: str | None) -> list[int]:
    """Buckets of all words and neighbouring pairs; the last word is paired with nothing."""
    hashes = [signed_hash(word) for word in WORD.findall(text or "")]
    pairs = [signed_hash(*hashes[i : i + 2]) for i in range(len(hashes))]
    return [value % quality.BUCKETS for value in hashes + pairs]


def test_quality_scores_are_mean_log_ratios(spark, folder):
    grams = {i: buckets(text) for i, text in TEXTS.items()}
    everything = Counter(b for found in grams.values() for b in found)
    trusted = Counter(b for i, found in grams.items() if i % 4 == 0 for b in found)

    def ratio(bucket):
        shares = [(counts[bucket] + 1) / (counts.total() + quality.BUCKETS) for counts in (trusted, everything)]
        return math.log(shares[0] / shares[1])

    rows = rows_of(jobs.quality_rules(spark, folder))
    for i, row in rows.items():
        expected = sum(map(ratio, grams[i])) / len(grams[i]) if grams[i] else 0.0
        assert row.score == pytest.approx(expected, abs=6e-4)
        assert row.n_words == len(WORD.findall(TEXTS[i] or "")) and row.kept == (not row.base_failed and row.score >= quality.THRESHOLD)
    assert {row.kept for row in rows.values() if not row.base_failed} == {True, False}


def test_secret_digests(spark, folder):
    found = 0
    for i, row in rows_of(jobs.secret_spans(spark, folder)).items():
        spans = []
        for place, (kind, (pattern, group, least)) in enumerate(BASE_SECRETS.items()):
            matches = [m for m in re.finditer(pattern, TEXTS[i] or "", re.ASCII) if len(m[group]) >= least]
            assert row[f"n_{kind}"] == len(matches)
            spans += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in matches]
        base = [text for *_, text in sorted(spans)]
        assert row.base_sha256 == sha(",".join(base)) and set(base) <= set(row.spans.split(","))
        found += len(base)
    assert found >= 5


def test_token_files_and_encoded_texts(spark, folder):
    start, files, encoded = 0, rows_of(jobs.token_file_round_trip(spark, folder)), rows_of(jobs.encoded_texts(spark, folder))
    decode = Tokenizer.from_file(jobs.tokenizer("byte_bpe_50k.json")).decode
    for i, text in TEXTS.items():
        ids = [*encode("word_bpe_49k.json", text), 2]
        assert tuple(files[i])[1:] == (start, len(ids), crc(ids))
        start += len(ids)
        ids = encode("byte_bpe_50k.json", text)
        assert tuple(encoded[i])[1:] == (len(ids), sha(",".join(map(str, ids))), sha(decode(ids, skip_special_tokens=False)))


def test_packed_pieces_cover_each_document(spark, folder):
    ids = {i: [*encode("byte_bpe_50k.json", text), 0] for i, text in TEXTS.items()}
    ends, places = Counter(), {}
    for row in sorted(jobs.packed_sequences(spark, folder).collect(), key=lambda row: (row.doc_id, row.start)):
        assert row.start == ends[row.doc_id] and row.doc_tokens == len(ids[row.doc_id])
        ends[row.doc_id] += row.length
        assert row.ids_crc32 == crc(ids[row.doc_id][row.start : ends[row.doc_id]])
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert ends == {i: len(found) for i, found in ids.items()}
    for pieces in places.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(length for _, length in pieces[:k]) for k in range(len(pieces))]
        assert sum(length for _, length in pieces) <= 1024


def test_toxicity_and_code_length_columns(spark, folder):
    for i, row in rows_of(jobs.toxicity_scores(spark, folder)).items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    lowered = {i: WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) for i, text in TEXTS.items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in TEXTS}
    known = Counter(token for i, words in lowered.items() if not held[i] for token in (*words, None))
    for i, row in rows_of(jobs.code_lengths(spark, folder)).items():
        tokens = [*lowered[i], None]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(tokens), sum(t in known for t in tokens), known.total())
        expected = sum(math.log10((known[t] + 0.5) / (known.total() + 0.5 * (len(known) + 1))) for t in tokens)
        assert row.base_score == pytest.approx(expected) and row.score < 0


def test_conversation_digests(spark):
    # Made-up turns; some texts hold control strings and escapes.
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|> <\\\\| <", None, "", "two\nlines", "é🙂"]
    turns = [(c, t, ("system", "user", "assistant")[(c + t) % 3], texts[(c * t) % len(texts)]) for c in range(6) for t in range(c + 1)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    for row in chat.checksums(chat.format_conversations(table)).collect():
        own = [(role, text or "") for conv_id, _, role, text in turns if conv_id == row.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_toxicity_fit_follows_the_corrected_risk(monkeypatch):
    """Every step equals one along a numerically found slope of the stated risk."""
    monkeypatch.setattr(toxicity, "STEPS", 40)
    toxic, unlabelled, prior = [[0, 1], [0, 1, 2], [1, 2]], [[3], [3, 4], [2, 4], [4]], 0.5

    def parts(weights):
        score = lambda text: sum(weights[b] for b in text) + weights[5]
        clean = lambda texts: np.mean([np.log1p(np.exp(score(text))) for text in texts])
        return prior * np.mean([np.log1p(np.exp(-score(text))) for text in toxic]), clean(unlabelled) - prior * clean(toxic)

    weights, mean, square, below_zero = np.zeros(6), np.zeros(6), np.zeros(6), 0
    for step in range(1, 41):
        negative = parts(weights)[1] < 0
        risk = (lambda w: -parts(w)[1]) if negative else (lambda w: sum(parts(w)))
        below_zero += negative
        slope = np.array([(risk(weights + h) - risk(weights - h)) / 2e-5 for h in 1e-5 * np.eye(6)]) + toxicity.SHRINK * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - toxicity.RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    found, bias = toxicity.fit([np.array(text) for text in toxic], [np.array(text) for text in unlabelled], prior)
    assert 0 < below_zero < 40
    assert np.allclose([*found[:5], bias], weights, atol=1e-3) and not found[5:].any()
