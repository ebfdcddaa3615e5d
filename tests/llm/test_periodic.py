"""Periodic runs of words against a comparison at every lag."""

from __future__ import annotations

import random

import pytest

from fleetlens.llm import periodic, queries


def expected(words: list[str]) -> list[tuple]:
    """Start, length and smallest period of every run."""
    runs: dict[tuple, int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period) and end > at:
                runs.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def stuttering(rng: random.Random) -> list[str]:
    """Words made up for the test, with parts repeated up to seven times."""
    words: list[str] = []
    while len(words) < rng.choice([0, 5, 40, 300]):
        part = [rng.choice("abé"[: rng.randint(1, 3)] + "d") for _ in range(rng.randint(1, 40))]
        words += part * rng.randint(1, 7) + part[: rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize("direct", [2, 4, periodic.DIRECT])
def test_equals_every_lag(monkeypatch, direct):
    monkeypatch.setattr(periodic, "DIRECT", direct)
    rng = random.Random(direct)
    texts = [stuttering(rng) for _ in range(300)]
    starts, lengths, periods, collapsed = periodic._collapse([" ".join(t) for t in texts])
    for words, *runs, kept in zip(texts, starts, lengths, periods, collapsed):
        want = expected(words)
        assert list(zip(*runs)) == want
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert kept == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_odd_rows_and_the_strongest_run(spark):
    rows = [(1, None, 0), (None, "", 0), (2, "a a a a a\n", 0), (2, "x " + "a b " * 4 + "c " * 6, 0), (3, "p q r " * 40_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    found = {r.row.text: r for r in periodic.collapse_runs(docs, ["doc_id", "text", "runs"]).collect()}
    assert [list(map(tuple, found[t].runs)) for _, t, _ in rows] == [[], [], [], [(1, 8, 2), (9, 6, 1)], [(0, 120_000, 3)]]
    assert [found[t].collapsed for _, t, _ in rows] == ["", "", "a a a a a", "x a b c", "p q r"]
    told = {(r.doc_id, r.n_runs): r for r in queries.word_runs(docs).collect()}
    assert told[2, 2][2:6] == (9, 6, 1, 6000) and told[1, 0][2:6] == (None,) * 4
    assert queries.word_runs(docs.limit(0)).count() == 0
