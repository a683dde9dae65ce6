"""Filter interactions against filters applied one after another."""

from __future__ import annotations

import re
from itertools import permutations

from tastegraph.llm.filter_audit import FILTERS, audit_filters

SCHEMA = "doc_id long, text string, source string, part string, n int"


def failures(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any(other is not None and other < doc_id and (said or "") == text for other, said, *_ in docs),
    }


def expected(docs, labels):
    rows = {}
    for part in {doc[2] or "" for doc in docs}:
        inside = [(doc[0], failures(doc[0], doc[1] or "", docs)) for doc in docs if (doc[2] or "") == part]
        totals = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = inside
            for step, name in enumerate(order, 1):
                lost, kept = [d for d in left if d[1][name]], [d for d in left if not d[1][name]]
                marks = [sum(any(found[mark] == 1 for found in labels if found[0] == d[0] is not None) for d in lost) for mark in (1, 2)]
                redundant = sum(d[1][name] for d in inside) - len(lost)
                alone = sum(d[1][name] and sum(d[1].values()) == 1 for d in inside)
                totals[name] += len(lost)
                rows[part, "".join(order), step] = [len(kept), len(lost), redundant, alone, *marks, name]
                left = kept
        for key, row in rows.items():
            if key[0] == part:
                row[-1] = totals[row[-1]]
    return rows


def test_every_step_of_every_order(spark):
    # Invented texts: copies within and across sources, shared and missing ids, odd white space, other scripts.
    long = " ".join(f"word{i}" for i in range(200))
    texts = [None, "", long, long, long + " #", "LOUD " * 210, "same words " * 150, long.upper(), "É é\x1c日本 " * 250, "a\x0bb\x0cc\u00a0d", long]
    docs = [(i, text, ("a", "b", None)[i % 3], "clash", 7) for i, text in enumerate(texts)]
    docs += [(3, long, "b", "clash", 7), (None, long, "a", "clash", 7), (None, long, "a", "clash", 7), (-5, "", "", "clash", 7), (20, "LOUD " * 210, "c", "x", 7)]
    labels = [(2, 1, 0), (3, 0, 1), (3, 1, 0), (4, 1, 1), (5, None, 1), (10, 1, None), (99, 1, 1), (None, 1, 1)]
    found = audit_filters(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(row[:3]): list(row[3:]) for row in found} == expected(docs, labels) and len(found) == 4 * 120 * 5


def test_no_documents_give_no_rows(spark):
    assert audit_filters(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
