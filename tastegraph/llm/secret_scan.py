"""Find secrets in texts with regular expressions behind a trigram index.

Every regular expression is turned into a Boolean query over trigrams that its
matches must contain.  Texts are indexed a slice at a time: postings list the
texts that hold each queried trigram, and the queries intersect them.  Only the
texts that remain are searched.  Expressions without mandatory trigrams are
run over every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import map_slices, texts

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression and the least length of a group (0: the match)."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: Kinds in the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_key", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("payment_key", r"[sr]k_live_[0-9A-Za-z]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

#: A query is a list of clauses, one of which must hold for each; a clause is a set of trigrams that must all occur.
Query = list[list[frozenset[bytes]]]


def trigram_query(pattern: str) -> Query:
    """What every match of a pattern must contain: for each entry, all trigrams of at least one alternative.

    Trigrams are of lower-cased UTF-8.  An empty query means that the pattern
    has no mandatory trigrams.
    """
    query: Query = []
    strings = {""}

    def close() -> None:
        nonlocal strings
        alternatives = []
        for string in strings:
            data = string.lower().encode()
            alternatives.append(frozenset(data[i : i + 3] for i in range(len(data) - 2)))
        if all(alternatives):
            query.append(alternatives)
        strings = {""}

    def extend(found: set[str] | None) -> None:
        nonlocal strings
        if found is None:
            close()
        elif len(strings) * len(found) > MOST_STRINGS:
            close()
            strings = found if len(found) <= MOST_STRINGS else {""}
        else:
            strings = {a + b for a in strings for b in found}

    def walk(items) -> None:
        for kind, value in items:
            if kind is op.SUBPATTERN:
                walk(value[3])
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and strings_of([(kind, value)]) is None and value[0] > 0:
                walk(value[2])
                close()
            else:
                extend(strings_of([(kind, value)]))

    walk(parser.parse(pattern))
    close()
    return query


def strings_of(items) -> set[str] | None:
    """All strings that a part of a parsed pattern matches, lower-cased; None if they are too many or unknown."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            part = {chr(value).lower()}
        elif kind is op.SUBPATTERN:
            part = strings_of(value[3])
        elif kind is op.BRANCH:
            parts = [strings_of(branch) for branch in value[1]]
            part = None if None in parts else set().union(*parts)
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 1:
            part = strings_of(value[2])
            part = part if part is None or value[0] else part | {""}
        else:
            part = None
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


class TrigramIndex:
    """Postings of chosen trigrams over a slice of texts."""

    def __init__(self, trigrams: set[bytes]):
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[[int.from_bytes(t, "big") for t in trigrams]] = True

    def fill(self, documents: list[str]) -> None:
        data = [text.encode().lower() for text in documents]
        ends = np.cumsum([len(d) + 2 for d in data])
        letters = np.frombuffer(b"\0\0".join([*data, b""]), np.uint8).astype(np.int32)
        codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        places = np.flatnonzero(self.wanted[codes])
        pairs = np.unique(codes[places].astype(np.int64) << 32 | np.searchsorted(ends, places, "right"))
        codes, documents = pairs >> 32, pairs & 0xFFFFFFFF
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        self.postings = dict(zip(codes[starts].tolist(), np.split(documents, starts[1:])))

    def matching(self, query: Query) -> np.ndarray:
        """The texts that satisfy a query."""
        found = None
        for alternatives in query:
            union = np.zeros(0, np.int64)
            for trigrams in alternatives:
                lists = sorted((self.postings.get(int.from_bytes(t, "big"), union[:0]) for t in trigrams), key=len)
                held = lists[0]
                for other in lists[1:]:
                    held = np.intersect1d(held, other, assume_unique=True)
                union = np.union1d(union, held)
            found = union if found is None else np.intersect1d(found, union, assume_unique=True)
        return found


class Scanner:
    """Finds the spans of all rules in slices of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        trigrams = {t for _, _, query in self.rules for alternatives in query for clause in alternatives for t in clause}
        self.index = TrigramIndex(trigrams)

    def scan(self, documents: list[str]) -> list[list[tuple[int, int, str]]]:
        """For each text its spans (start, end, kind), by start and then in the rules' order."""
        found: list[list[tuple[int, int, str]]] = [[] for _ in documents]
        self.index.fill(documents)
        for rule, pattern, query in self.rules:
            for i in self.index.matching(query).tolist() if query else range(len(documents)):
                for match in pattern.finditer(documents[i]):
                    if len(match[rule.group]) >= rule.least:
                        found[i].append((*match.span(), rule.kind))
        for spans in found:
            spans.sort(key=lambda span: span[0])
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets in every text: doc_id and spans, an array of (kind, start, end) in code points, end exclusive.

    Matches of one rule don't overlap; those of different rules may.  One row
    per input row, with an empty array where nothing is found or the text is
    null or empty.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(span))])

    def make():
        scanner = Scanner(rules)

        def run(batch):
            found = scanner.scan(texts(batch["text"]))
            return {"doc_id": batch["doc_id"], "spans": [[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in found]}

        return run

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make, schema)


def redact(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    """The text with every run of overlapping spans replaced by a mark."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """The same rows with every secret in ``text`` replaced by a mark; null texts stay null and other columns as they are."""
    schema = pa.schema([("text", pa.string())])

    def run(batches):
        scanner = Scanner(rules)
        for batch in batches:
            documents = texts(batch["text"])
            spans = scanner.scan(documents)
            clean = [redact(text, found, mark) for text, found in zip(documents, spans)]
            column = pa.array(clean, schema.field("text").type, mask=np.array(batch["text"].is_null()))
            yield batch.set_column(batch.schema.get_field_index("text"), batch.schema.field("text"), column.cast(batch.schema.field("text").type))

    return docs.mapInArrow(run, docs.schema)
