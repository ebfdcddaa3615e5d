"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from fleetlens.llm import search


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    counts = [c for c in counts if c[2]]
    n_docs, n_terms = len(counts), sum(c[2] for c in counts)
    holding = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, tf, n in counts:
            m = 25 + 75 * n * n_docs // n_terms
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                    for t in terms(text) if tf[t])
            scores.append((-s, i is None, i, s))
        out += [(item, rank + 1, i, s) for rank, (_, _, i, s) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:k]) if s > 0]
    return sorted(out)


@pytest.mark.parametrize("postings, chars", [(1 << 22, 1 << 22), (300, 60)])
def test_equals_full_scoring(spark, monkeypatch, postings, chars):
    monkeypatch.setattr(search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(search, "BLOCK_CHARS", chars)
    rng = random.Random(postings)
    words = ["the", "The", "Ärger", "ärger", "x1", "日本"] + ["".join(rng.choices("abcde", k=3)) for _ in range(60)]
    weights = [1 / (k + 1) for k in range(len(words))]
    text = lambda n: rng.choice([" ", ", ", "\n", "-"]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([1, 3, 20, 90]))) for i in range(700)]
    docs += [(i + 700, docs[5][1]) for i in range(30)] + [(900, None), (901, ""), (902, "!?"), (903, "the " * 3000)]
    items = [(k, text(rng.choice([1, 4, 15]))) for k in range(12)] + [(50, None), (51, "nowhere"), (52, "the the the"), (53, docs[5][1])]
    got = search.search(spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, score int"),
                        spark.createDataFrame(items, "item_id bigint, text string"), 7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(docs, items, 7)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "a"), (7, "a")], "item_id bigint, text string")
    assert sorted((r.item_id, r.rank, r.doc_id) for r in search.search(docs, items, 2).collect()) == [(7, 1, 1), (7, 1, 1), (7, 2, 1), (7, 2, 1)]
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
