"""Near duplicates by sketches against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from fleetlens.llm import sketches


def shingles(text: str | None) -> set:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split()]
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def expected(rows: list[tuple]) -> dict[int, tuple]:
    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def made_up(n: int, seed: int) -> list[tuple]:
    """Texts invented for the test: chains of edited copies, short texts, odd rows."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n", "One", "one", "ONE two", "one two", "Ä b", "ä b"]
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    while len(texts) < n:
        words = [word() for _ in range(rng.choice([4, 8, 30, 120]))]
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(words))
            for _ in range(max(1, len(words) // 25)):
                words[rng.randrange(len(words))] = word()
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [1024, 4])
def test_finds_every_component(spark, monkeypatch, block):
    monkeypatch.setattr(sketches, "BLOCK", block)
    monkeypatch.setattr(sketches, "SHARED", 2)
    rows = made_up(400, block)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in sketches.near_duplicates(docs).collect()}
    assert got == expected(rows)


def test_large_group_of_edited_copies_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(sketches, "BLOCK", 16)
    rng = random.Random(3)
    base, rows = [f"w{k}" for k in range(60)], []
    for i in range(150):
        words = list(base)
        for k in rng.sample(range(60), rng.choice([1, 2, 3, 4])):
            words[k] = f"x{rng.randrange(9999)}"
        rows.append((i, " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in sketches.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == expected(rows)


def test_repeated_and_null_ids_and_no_rows(spark):
    schema = "doc_id bigint, text string"
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "q r s t"), (2, "u v w"), (None, None)]
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in sketches.near_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (2, 2, True), (2, 2, True)]
    assert sketches.near_duplicates(spark.createDataFrame([], schema)).count() == 0
