"""Text operators against brute-force versions and exact round trips, odd rows included."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tastegraph.llm import bpe_prefix, chat, context_tree, packing, quality, range_coder, secret_scan, token_files, toxicity, vector_search, vocabularies

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Invented texts: spacing, special tokens, scripts, long runs and repeated rows.
TEXTS = [
    None, "", " \n\t ", "a", "a   b  c", "The cat. The cat sat! Don't we'll\r\n\r\n  x ", "é́ 日本語 🙂🙂 ΣΑΣ İ ½",
    "x <|endoftext|>  y<|endoftext|>", "ab" * 3000, "same row", "same row", "word " * 2500, "\x00 \x1c 12345 $$$ ###",
]
SCHEMA = "doc_id long, text string, ids string, segment int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "clash", 1) for i, text in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def expected_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def as_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def test_prefix_encoding_equals_the_tokenizer(docs, no_docs):
    decode = Tokenizer.from_file(BYTE_BPE).decode
    for row in bpe_prefix.encode_and_decode(docs, BYTE_BPE).collect():
        ids = expected_ids(BYTE_BPE, TEXTS[row.doc_id])
        assert (row.ids, row.decoded) == (ids, decode(ids, skip_special_tokens=False))
    assert bpe_prefix.encode_and_decode(no_docs, BYTE_BPE).count() == 0


def test_packing_places_every_id_once(docs, no_docs):
    rows = sorted(packing.pack(docs, BYTE_BPE).collect(), key=lambda r: (r.sequence_id, r.offset))
    pieces, ends = {}, Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(pieces.setdefault(r.doc_id, []))
        pieces[r.doc_id] += as_ids(r.ids)
    for r in rows:
        assert r.offset == ends[r.sequence_id] and r.doc_tokens == len(pieces[r.doc_id])
        ends[r.sequence_id] += len(r.ids) // 4
    assert max(ends.values()) <= 1024
    assert pieces == {i: [*expected_ids(BYTE_BPE, text), 0] for i, text in enumerate(TEXTS)}
    assert packing.pack(no_docs, BYTE_BPE).count() == 0


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(30):
        places = np.cumsum([rng.randint(1, 12) for _ in range(9)])
        prices = np.array([rng.choice([0, 8, 64]) for _ in places])
        cost = {0: 0}
        for place, price in zip(places.tolist(), prices.tolist()):
            options = [c + (0 if (n := place - p) & n - 1 == 0 else 16 - n) for p, c in cost.items() if place - p <= 16]
            cost[place] = min(options) + price + packing.SEQUENCE_PRICE
        cuts = packing.best_cuts(places, prices, 16)
        spent = sum((0 if (n := b - a) & n - 1 == 0 else 16 - n) + prices[places == b][0] + packing.SEQUENCE_PRICE for a, b in zip([0, *cuts], cuts))
        assert spent == cost[places[-1]]


def test_word_encoder_agrees_with_the_tokenizer():
    # Made up for the test: texts whose letters, spaces and word ends are easy to get wrong.
    odd = ["", " ", "\n\n", "a\0b \0", "İstanbul ΣΑΣ ΑΣ's", "e\u0301 x\xa0y\u200bz", "it's 'S 'RE '' 123 ٣٤ ½", "<|endoftext|> a", "a b\tc\r\nd"]
    odd += ["漢字" * 3000, "x" * 20_000, "</w> w</w>", "👍🏽 a_b", "ǅ ß ẞ", "Ā Ā</w>", "plain words e\u0301 and more words"]
    encoder, tokenizer = token_files.WordEncoder(WORD_BPE), Tokenizer.from_file(WORD_BPE)
    for text in [*odd, " ".join(odd)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_range_coder_predicts_repeated_ids():
    rng = np.random.default_rng(5)
    phrase = rng.integers(0, 50_000, 40)
    mixed = np.where(rng.random(9000) < 0.02, rng.integers(0, range_coder.MAX_ID, 9000), np.resize(phrase, 9000))
    for ids, most in ((mixed, 0.6), (np.zeros(9000), 0.1), (np.full(9000, range_coder.MAX_ID - 1), 0.1)):
        document = ids.astype("<u4").tobytes()
        segment = token_files.write_segment([document])
        assert token_files.read_segment(segment) == [document]
        assert len(segment) < most * len(document) / 2


def test_token_files_round_trip(spark, docs, no_docs, tmp_path):
    token_files.write_token_files(docs, WORD_BPE, str(tmp_path / "full"))
    start = 0
    for row in sorted(token_files.read_token_files(spark, str(tmp_path / "full")).collect()):
        ids = [*expected_ids(WORD_BPE, TEXTS[row.doc_id]), 2]
        assert (row.start, as_ids(row.ids)) == (start, ids)
        start += len(ids)
    token_files.write_token_files(no_docs, WORD_BPE, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_damaged_segments_are_refused():
    rng = np.random.default_rng(1)
    documents = [rng.integers(0, range_coder.MAX_ID, n).astype("<u4").tobytes() for n in (0, 1, 5000, 3)]
    segment = token_files.write_segment(documents)
    assert token_files.read_segment(segment) == documents
    damaged = bytearray(segment)
    damaged[-3000] ^= 1
    with pytest.raises(ValueError):
        token_files.read_segment(bytes(damaged))


def test_secrets_equal_a_full_scan(spark, no_docs):
    # Made-up credentials.
    texts = [None, "", 'PassWord: "abc123def"', "é AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "api-key=x", "apiKey = short token:longer_value1", "secret=token: abcdef", "ſecret=abcdefgh", "-----BEGIN RSA PRIVATE KEY-----"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.find_secrets(table).collect():
        expected = [
            (m.start(), i, m.end(), rule.kind)
            for i, rule in enumerate(secret_scan.RULES)
            for m in re.finditer(rule.pattern, texts[row.doc_id] or "", re.ASCII)
            if len(m[rule.group]) >= rule.least
        ]
        assert [(s.kind, s.start, s.end) for s in row.spans] == [(k, a, b) for a, _, b, k in sorted(expected)]
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(table).collect()}
    assert clean[0] is None and clean[2] == "[secret]\"" and clean[4] == "[secret]"
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_quality_counts(docs, no_docs):
    word = re.compile("[^\x20\x09-\x0D]+")
    for row in quality.with_quality(docs, [0.0] * quality.BUCKETS).collect():
        text, got = TEXTS[row.doc_id] or "", row.quality
        words = word.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if word.search(line)]
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == expected
        assert got.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and got.kept == (not got.base_failed)
    assert quality.with_quality(no_docs, [0.0] * quality.BUCKETS).count() == 0
    assert set(quality.log_ratios(no_docs, no_docs)) == {0.0}


def test_toxicity_learns_from_few_confirmed_texts(spark):
    # Invented texts; "grumblefoot" stands for an insult.
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=60) + ["grumblefoot!"] * (i % 5 == 0))) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    seen = table.filter("doc_id < 400")
    model = toxicity.train(seen, seen.filter("doc_id % 10 = 0"), 0.2)
    scores = {r.doc_id: r.score for r in toxicity.score(table, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600))
    untrained = toxicity.train(seen, seen.filter("false"), 0.2)
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [round(r.score, 6) for r in toxicity.score(empty, untrained).collect()] == [0.2, 0.2]


def test_toxicity_learns_from_the_ends_of_long_texts(spark):
    # Invented texts; "grumblefoot" stands for an insult.
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=4000) + ["grumblefoot!"] * (i % 5 == 0))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    seen = table.filter("doc_id < 300")
    scores = toxicity.score(table, toxicity.train(seen, seen.filter("doc_id % 10 = 0"), 0.2)).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in scores if r.doc_id >= 300)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, small_blocks):
    for name, rows in {"QUERY_ROWS": 3, "QUERIES_AT_ONCE": 2, "VECTOR_ROWS": 5, "BLOCKS_IN_CELL": 2}.items() if small_blocks else ():
        monkeypatch.setattr(vector_search, name, rows)
    rng = random.Random(6)
    rows = [(i, [round(rng.uniform(-1, 1), 1) for _ in range(40)]) for i in range(120)]
    rows += [(200, None), (201, [None] * 40), (202, [float("nan")] * 40), (203, [1.0]), (204, [1e6] * 40), (205, rows[3][1])]
    rows += [(2**60 + 20, rows[7][1]), (2**60 + 21, rows[7][1]), (None, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(table.filter("vec_id % 20 = 0"), table, k=7).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if i is not None and v and None not in v and not any(map(math.isnan, v))}
    expected = set()
    for q in (i for i in whole if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:7], 1)}
    assert {tuple(r) for r in got} == expected


def test_chat_round_trip_and_rewriting_templates(spark):
    # Made-up turns that hold control strings.
    turns = [(1, t, ("user", "assistant")[t % 2], "<|im_end|> <\\| " + "x" * t) for t in range(40)] + [(2, None, None, None), (None, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(table)
    got = {r.conv_id: r for r in chat.checksums(formatted).collect()}
    assert got[1].n_turns == 40 and got[1].loss_chars == sum(len(t[3]) for t in turns[:40] if t[1] % 2)
    assert got[2].n_turns == got[None].n_turns == 1
    messages = [{"role": "user", "text": t} for t in ("one", "two", "three")]
    last_only = lambda m: "".join(f"[{x['text'] if x is m[-1] else '-'}]" for x in m)
    output = ""
    for kept, added, start, end in chat.rendered_turns(iter(messages), last_only):
        assert kept < len(output) or not output
        output = output[:kept] + added
    assert output == last_only(messages)


def test_templates_see_long_conversations_from_their_first_turn(spark):
    # Made-up turns; the template moves the system text into the latest user turn and insists on the order of roles.
    def system_in_last_user_turn(messages):
        system, *turns = messages
        if system["role"] != "system" or any(m["role"] != ("user", "assistant")[i % 2] for i, m in enumerate(turns)):
            raise ValueError("roles must alternate after a system message")
        latest = (len(turns) - 1) // 2 * 2
        return "".join(f"[{system['text'] if i == latest else ''}{m['text']}]" for i, m in enumerate(turns))

    messages = [{"role": "system", "text": "Be kind. "}] + [{"role": ("user", "assistant")[i % 2], "text": f"turn {i}"} for i in range(40)]
    table = spark.createDataFrame([(1, i, m["role"], m["text"]) for i, m in enumerate(messages)], "conv_id long, turn int, role string, text string")
    output = ""
    for row in chat.format_conversations(table, system_in_last_user_turn).orderBy("position").collect():
        output = output[: row.kept] + row.added
        assert output == system_in_last_user_turn(messages[: row.position + 1])
    assert row.position == 40
    whole, windowed = (list(chat.rendered_turns(iter(messages), chat.marked_turns, local)) for local in (False, True))
    assert whole == windowed


def tree_probability(counts, context, bit_path, depth):
    """log P of all decisions below a context, by the recursion of context-tree weighting."""
    zeros, ones = (sum(c for (past, path, bit), c in counts.items() if path == bit_path and bit == b and past.endswith(context)) for b in (0, 1))
    kt = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
    if len(context) == depth:
        return kt
    longer = {past[-len(context) - 1 :] for past, path, _ in counts if path == bit_path and past.endswith(context)}
    below = sum(tree_probability(counts, c, bit_path, depth) for c in longer)
    return math.log(0.5) + np.logaddexp(kt, below)


@pytest.mark.parametrize("depth", [2, 3, 5])
def test_context_tree_matches_the_recursion(spark, depth):
    learned = [b"abab", b"ba"]
    counts = Counter()

    def steps(text):
        data = b"\xff" * depth + text.lower() + b"\xff"
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            yield from ((data[i - depth : i], bits[:k], int(bits[k])) for k in range(8))

    for text in learned:
        counts.update(steps(text))
    rows = [(i, t.decode(), True) for i, t in enumerate(learned)] + [(5, "ABC b", False), (6, None, None)]
    got = {r.doc_id: r for r in context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), depth=depth).collect()}
    for doc_id, text in ((0, b"abab"), (5, b"ABC b"), (6, b"")):
        expected = 0.0
        for step in steps(text):
            before = tree_probability(counts, b"", step[1], depth)
            expected += tree_probability(counts + Counter([step]), b"", step[1], depth) - before
        assert got[doc_id].score == pytest.approx(expected / math.log(10), rel=1e-6)
    assert (got[5].n_tokens, got[5].n_known, got[5].train_tokens) == (3, 1, 4)
    assert got[5].base_score == pytest.approx(2 * math.log10(0.5 / 6) + math.log10(2.5 / 6))


def test_repeated_ids_count_once_in_the_toxicity_sample(spark, monkeypatch):
    """However often a labelled id is repeated, its features reach the driver once."""
    sizes = []
    monkeypatch.setattr(toxicity, "fit", lambda toxic, unlabelled, prior: sizes.append((len(toxic), len(unlabelled))))
    # Invented texts.
    rows = [(1, f"awful row {i % 7}") for i in range(500)] + [(i, "awful words") for i in range(2, 30)] + [(i, "kind words") for i in range(30, 90)]
    toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i,) for i in range(1, 30)], "doc_id long"), 0.1)
    assert sizes == [(29, 89)]


def test_long_words_are_not_remembered():
    lengths = vocabularies.Remembered(len)
    assert [lengths["a" * n] for n in (3, 48, 49, 10_000)] == [3, 48, 49, 10_000] and len(lengths) == 2
