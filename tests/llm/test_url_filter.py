"""URL rules against a plain version; the character models against URLs they haven't seen."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tastegraph.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SCHEMA = "page_id long, url string, host string, score double, accepted boolean"


def rule_of(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    fits = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_rules_fit_subdomains_and_paths(spark):
    urls = [
        None, "", "no scheme.net/", "http://a.net", "http://a.net/", "HTTP://A.EXAMPLE.NET/en/x?y#z", "http://example.net/en", "http://notexample.net/en/",
        "x://y://b.net/", "http://example.com/de/", "http://example.com?/de/", "http://exämple.org/fr/é", "http://ÀB.org/fr/", "http://org/fr/\n1", "http://a.org/FR/", "://net/",
    ]
    rows = url_filter.judge(spark.createDataFrame([(i, url, "clash", 1.0, True) for i, url in enumerate(urls)], SCHEMA), RULES).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule = rule_of(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == RULES[rule] if rule else row.verdict in ("allow", "block")


def test_models_tell_new_urls_apart(spark):
    draw = random.Random(5)
    kinds = {"net/": ["cheap", "pills", "casino", "bonus"], "org/fr/": ["garden", "library", "museum", "school"]}

    def url(rule, words):
        return f"http://{draw.choice(words)}-{draw.choice(words)}{draw.randrange(99)}.{rule}{draw.choice(words)}"

    seen = [url(rule, words) for rule, words in kinds.items() for _ in range(300)]
    new = [url("info/", words) for words in kinds.values() for _ in range(50)]
    pages = spark.createDataFrame([(i, u, "", 0.0, None) for i, u in enumerate(seen + new)], SCHEMA)
    verdicts = [row.verdict for row in url_filter.judge(pages, RULES).filter("rule IS NULL").orderBy("page_id").collect()]
    right = sum(map(str.__eq__, verdicts, ["block"] * 50 + ["allow"] * 50))
    assert right >= 90


def test_probabilities_follow_the_mixing_rule():
    grams, _ = url_filter.url_grams([b"abab/a", b"", b"b7B\xc3"])
    counts = np.bincount(grams, minlength=1 << 20)
    likely = np.exp(url_filter.log_likelihoods(counts)).reshape(-1, 32)
    assert np.allclose(likely.sum(axis=1), 1)
    seen = Counter(map(int, grams))

    def expected(gram, order):
        if order < 0:
            return 1 / 32
        size = 32 ** (order + 1)
        after = Counter()
        for other, n in seen.items():
            if other % size // 32 == gram % size // 32:
                after[other % 32] += n
        shorter = expected(gram, order - 1)
        return (after[gram % 32] + len(after) * shorter) / (sum(after.values()) + len(after)) if after else shorter

    for gram in [*seen, 0, 1 << 19, 12345]:
        assert math.isclose(likely.ravel()[gram], expected(gram, 3), rel_tol=1e-9)


@pytest.mark.parametrize("bins, threshold", [([], 0), ([(True, 5, 1)], 0), ([(True, 30, 8), (False, 10, 1), (True, 5, 2)], 0.11), ([(True, -3, 1), (False, -9, 4)], -0.03)])
def test_threshold_balances_both_errors(bins, threshold):
    assert url_filter.best_threshold(bins) == threshold


def test_without_rejected_urls_all_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.org/fr/", "", 0.0, None), (2, "http://b.info/", "", 0.0, None)], SCHEMA)
    assert {row.verdict for row in url_filter.judge(pages, RULES).collect()} == {"allow"}
    assert url_filter.judge(pages.limit(0), RULES).count() == 0
