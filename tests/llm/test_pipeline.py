"""The corpus pipeline stage by stage, and the counts and targets its stages rest on, over made-up documents."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from fleetlens.llm import mixing, quality

SCHEMA = "doc_id bigint, text string, lang string, source string, key string, `row` int"
ITEM = "Every benchmark item of this made-up test asks for one thing in more than ten words"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose, and one document or more for each stage to drop; ids may be null or repeated."""
    path = str(tmp_path_factory.mktemp("tables"))
    texts = {k: prose(k) for k in range(20)}
    texts |= {20: None, 21: "", 22: "too short", 23: "again and " * 40, 24: texts[3], 25: texts[4] + " end", 26: prose(26) + " " + ITEM.upper() + " " + prose(27)}
    rows = [(k, t, "en" if k % 2 else None, ["b", "a", None][k % 3], "k", 1) for k, t in texts.items()]
    rows += [(None, prose(30), None, "a", None, None), (5, texts[5], "en", "a", "k", 1), (5, prose(31), "en", "a", "k", 1)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("i", ITEM), ("none", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_drops_its_own(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {tuple(r) for r in docs.collect()}
    gone = []
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_one_of_each, corpus_pipeline.drop_leaks):
        left = stage(spark, docs, folder)
        rows = left.collect()
        assert left.columns == docs.columns and {tuple(r) for r in rows} <= everything
        before = sorted((str(r.doc_id) for r in docs.collect()), key=str)
        for r in rows:
            before.remove(str(r.doc_id))
        gone.append(before)
        docs = spark.createDataFrame(rows, SCHEMA)
    assert gone == [["20", "21", "22", "23"], ["24", "25", "5"], ["26"]]
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert {r.doc_id for r in packed} <= {*range(20), None} and len(packed) > 20
    assert [r.start for r in packed] == [sum(r.n_tokens for r in packed[:k]) for k in range(len(packed))]


def test_stages_on_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
    windows = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            sum(s in lines[:i] for i, s in enumerate(lines)), len(repeated))


def test_text_counts():
    """Texts made up of few pieces, so that lines and windows repeat."""
    rng = random.Random(1)
    pieces = ["a", "b", "é😀", "#", "<|>", " ", " ", " ", "\n", "\n", "\t", "\r", "\x0b", "\x1c", " ", " ", "\x85"]
    for text in ["", " ", "\n\n", *("".join(rng.choices(pieces, k=rng.randint(1, 80))) for _ in range(3000))]:
        assert quality.text_counts(text) == plain_counts(text), repr(text)
    assert quality.text_counts(None) == (0,) * 6


def test_targets_share_the_excess(spark):
    """Worked by hand: ``a`` stops at twice its 100 words, the 2,950 words left are shared two to one."""
    rows = [(i, "w " * 10, "a" if i < 10 else "b" if i < 110 else None) for i in range(210)]
    got = {r.row.source: r.target for r in mixing.mixed(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert got == pytest.approx({"a": 200, "b": 2950 * 2 / 3, None: 2950 / 3})
