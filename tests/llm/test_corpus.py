"""Corpus operations against plain Python on small made-up rows, odd ones included."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlens.llm import contamination, licenses, mixing, personal, quality, repeats, similar, tokens, toxicity, transcripts

COLUMNS = "doc_id bigint, text string, lang string, source string, n_words string, row string"


def make_texts() -> list[str | None]:
    """Made-up prose with copies, near copies, shared passages, odd and empty texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé😀", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: rng.choices(words, k=n)
    base, passage = prose(120), " ".join(prose(25))
    near = []
    for _ in range(12):
        copy = list(base)
        for k in rng.sample(range(120), rng.randint(1, 4)):
            copy[k] = rng.choice(words)
        near.append(" ".join(copy))
    shared = [" ".join(prose(20)) + " " + passage + "\n" + " ".join(prose(20)) for _ in range(6)]
    return [None, "", " \n\t ", "one", "one", "two words", "a" * 3000, *near, near[0], near[0], *shared, *(" ".join(prose(60)) for _ in range(8))]


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, ["b", "a", None][i % 3], "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_planes_round_trip(spark, docs, tmp_path, planes):
    path = str(tmp_path / "ids")
    tokens.write_planes(docs, path, tokens.default_tokenizer(), planes=planes, block_ids=100, chunk_ids=700)
    got = {r.doc_id: r for r in tokens.read_planes(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(tokens.default_tokenizer()), 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_near_duplicates_equal_brute_force(docs):
    sets = []
    for t in TEXTS:
        w = (t or "").split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    linked = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b) - 1e-9
    links = {i: {j for j in range(len(sets)) if j != i and linked(sets[i], sets[j])} for i in range(len(sets))}
    for r in similar.near_duplicates(docs).collect():
        seen, todo = {r.doc_id}, [r.doc_id]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        assert (r.n_links, r.class_id) == (len(links[r.doc_id]), min(seen))


def test_blocks_of_a_large_group_lose_no_link(docs, monkeypatch):
    whole = {tuple(r) for r in similar.near_duplicates(docs).collect()}
    monkeypatch.setattr(similar, "BLOCK", 3)
    assert {tuple(r) for r in similar.near_duplicates(docs).collect()} == whole


def test_tasks_do_not_grow_with_a_group(spark):
    for blocks in (10, 40):
        nodes = spark.range(100 * blocks).select(F.col("id").alias("node"), F.lit(7).alias("grp"), F.lit(blocks).alias("n_blocks"))
        dealt = similar.in_blocks(nodes, blocks).groupBy(*similar.TASK).count()
        assert dealt.count() == blocks * (blocks + 1) // 2
        assert dealt.agg(F.max("count")).first()[0] < 300


def test_one_row_of_each_group_stays(spark):
    """Made-up texts under repeated and null ids."""
    a, b, c = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    rows = [(5, a, "x"), (5, a, "x"), (7, a, "y"), (None, a, "x"), (None, b, "x"), (None, b, "x"), (5, c, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)
    left = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == [(5, a, "x"), (5, c, "x"), (None, b, "x")]


def test_repeats_equal_brute_force(docs):
    seen: set[bytes] = set()
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), set()
        for k in range(len(data) - 49):
            own.add(data[k : k + 50])
            if data[k : k + 50] in seen:
                gone[k : k + 50] = b"\1" * 50
        seen |= own
        kept = bytes(c for c, g in zip(data, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept) == (len(data), sum(gone), runs, kept)


@pytest.mark.parametrize("same_marks", [False, True])
def test_repeats_under_null_and_repeated_ids(spark, monkeypatch, same_marks):
    """Made-up texts; a passage of the first document comes again under ids that say little."""
    if same_marks:
        monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("bigint"))
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, other = text(200), text(300)
    rows = [(1, passage), (None, text(400) + passage), (None, other), (None, other + "!"), (None, "short"), (3, text(250) + passage), (3, text(90)), (3, text(500))]
    got = {r.kept.decode(): r.n_removed for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()}
    assert got == {t.removesuffix(passage) if i != 1 else t: 200 * (i != 1 and t.endswith(passage)) for i, t in rows}


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 300])
def test_leaks_with_short_items_and_several_blocks(spark, docs, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    long = [t for t in TEXTS if t and len(t.split()) > 50]
    items = [(k, " ".join(t.split()[5:30]).upper()) for k, t in enumerate(long[:9])] + [(50, "two words"), (51, None), (52, ""), (None, "one")]
    windows: dict[tuple, set[str]] = {}
    for name, text in items:
        w = contamination.split_words(text)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(str(name))
    found = contamination.find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string"), ["doc_id", "n_words"])
    for r in found.collect():
        w = contamination.split_words(TEXTS[r.row.doc_id])
        hit, names = set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if match := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= match
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(names))
        assert {i for m in r.matches for i in range(m.start, m.start + m.length)} == hit and {m["item"] for m in r.matches} == names


def test_longest_match_with_each_item(spark):
    """Made-up words: two items adjoin in the document, one of them comes twice."""
    a, b = [f"a{k}" for k in range(14)], [f"b{k}" for k in range(12)]
    docs = spark.createDataFrame([(1, " ".join(["x"] + a + b + ["y"] + a[2:13])), (2, None)], "doc_id int, text string")
    items = spark.createDataFrame([("A", " ".join(a)), ("B", " ".join(["z"] + b)), ("B", " ".join(b))], "item_id string, text string")
    found = {r.row.doc_id: [tuple(m) for m in r.matches] for r in contamination.find_leaks(docs, items, ["doc_id"]).collect()}
    assert found == {1: [("A", 1, 14), ("A", 28, 11), ("B", 15, 12)], 2: []}


def test_mix_comes_near_its_targets_and_repeats(docs):
    mixed = mixing.mixed(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies")
    rows = mixed.collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mixed(docs).select(*["row.doc_id", "row.source"], *mixed.columns[2:]).collect()), key=str)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert {r.copies for r in rows if r["size"] == 0} == {0} and max(r.copies for r in rows) <= 2


def test_certified_is_the_exact_binomial_bound():
    assert quality.certified(0, 300, 0.01, 0.05) and not quality.certified(0, 298, 0.01, 0.05)
    assert not quality.certified(5, 300, 0.01, 0.05) and not quality.certified(0, 0, 0.01, 0.05)


def test_quality_rules_reject_labelled_junk_only(spark):
    """Made-up documents: junk has a symbol after each word."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(i, " ".join(word() + "#" * (i % 5 == 0) for _ in range(60)), "en") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    counted = quality.with_counts(docs, ["doc_id", "lang"])
    for r in quality.judge(counted, quality.calibrate(counted, labels)).collect():
        assert r.kept == (r.row.doc_id % 5 != 0)


def test_languages_with_few_labels_get_quality_rules(spark):
    """Made-up documents: junk has a symbol after each word; two languages only have enough labels together."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    langs = ["de"] * 250 + ["fr"] * 100 + [None] * 100
    rows = [(i, " ".join(word() + "#" * (i % 5 == 0) for _ in range(60)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame([*rows, (1000, rows[0][1], "xx")], "doc_id bigint, text string, lang string")
    labels = docs.where("doc_id < 1000").select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    counted = quality.with_counts(docs, ["doc_id", "lang"])
    for r in quality.judge(counted, quality.calibrate(counted, labels)).collect():
        assert r.kept == (r.row.doc_id % 5 != 0 or r.row.lang == "xx")


def test_personal_data_kinds(spark):
    """Made-up contacts and the public test numbers of card and account formats."""
    cases = {
        "a@b.com_x@c.de y": "email:0:7,email:7:14", "é 1.2.3.4.5 and 256.1.1.1": "ip:2:9",
        "4111 1111 1111 1111, 4111 1111 1111 1112": "card:0:19", "+1 (482) 555-6762 or +12": "phone:0:17",
        "call 482-555-6762": "local_phone:5:17", "see 482-555-6762": "", "DE89 3704 0044 0532 0130 00": "iban:0:27",
        "IBAN BE68 5390 0754 7034 BIC GKCCBEBB": "iban:5:24", "482-555-6762 (mobile)": "local_phone:0:12",
        "DE88 3704 0044 0532 0130 00": "", "": "", " ".join(["u@x.org"] * 1200): ",".join(f"email:{8 * k}:{8 * k + 7}" for k in range(1200)),
    }
    docs = spark.createDataFrame([(t,) for t in [*cases, None]], "text string")
    found = personal.find_personal_data(docs, ["text"]).select("row.text", personal.as_text(F.concat("sure", "likely")).alias("spans"))
    assert {r.text: r.spans for r in found.collect()} == cases | {None: ""}


def test_licenses():
    known = licenses.Templates(licenses.TEMPLATES, licenses.THRESHOLD)
    for name, texts in licenses.TEMPLATES.items():
        assert all(known.scan("Some text.\n\n" + t + "\n\nMore.").get(name) == 1.0 for t in texts)
    assert known.scan(None) == {} and known.scan("a free licence to talk about the licence of others") == {}


@pytest.mark.parametrize("text, names", [
    ("This package is released under the MIT License, see the LICENSE file for details.", ["MIT"]),
    ("Copyright 2024 X. Licensed under the MIT License.", ["MIT"]),
    ("Copyright (c) 2024 X, licensed under the Apache License, Version 2.0", ["Apache-2.0"]),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
     "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", ["GPL-2.0"]),
    ("You may use it under the MIT License or under the Apache License, Version 2.0, as you like.", ["Apache-2.0", "MIT"]),
    ("All pictures are licensed under CC BY-SA 3.0 unless stated otherwise below.", ["CC-BY-SA-3.0"]),
    ("MIT License\n\nCopyright 2024 X", ["MIT"]), ("The MIT License (MIT)", ["MIT"]), ("name: x\nLicense: BSD-3-Clause\n", ["BSD-3-Clause"]),
    ("# SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("This software is not licensed under the MIT License.", []), ("Many people like the MIT License for being short.", []),
])
def test_notices_inside_longer_text(text, names):
    """Made-up sentences around common notices."""
    assert sorted(licenses.Templates(licenses.TEMPLATES, licenses.THRESHOLD, licenses.TITLES).scan(text)) == names


def test_unmarked_turns_are_recovered():
    """Made-up chat in which the second speaker has no marker."""
    turns = transcripts.parse("User: hi\nhello there\nUser: more?\nAI: yes\nindeed", transcripts.Model.fit())[1]
    assert turns == [("user", "hi"), ("assistant", "hello there"), ("user", "more?"), ("assistant", "yes\nindeed")]
    assert transcripts.parse(" \n", transcripts.Model.fit()) == (False, []) == transcripts.parse(None, transcripts.Model.fit())


def test_lines_that_look_like_markers():
    """Made-up chats: words that may name a speaker count only where the order of speakers allows it."""
    turns = lambda text: transcripts.parse(text, transcripts.Model.fit())[1]
    assert turns("Q: why?\nA: so\nQ: and?\nA: no") == [("user", "why?"), ("assistant", "so"), ("user", "and?"), ("assistant", "no")]
    assert turns("User: read this\nContext: a shop\nAI: done") == [("user", "read this\nContext: a shop"), ("assistant", "done")]
    assert turns("User: sum?\nAI: I add them.\nAnswer: 42\nUser: thanks") == [("user", "sum?"), ("assistant", "I add them.\nAnswer: 42"), ("user", "thanks")]


def test_parts_of_a_conversation_join_to_the_whole(spark):
    """A made-up chat of 300 lines, some unmarked, read in parts and at once."""
    lines = [(7, n, ("User: " if n % 4 == 0 else "AI: " if n % 4 == 2 else "") + f"line {n}", 0) for n in range(300)] + [(8, None, None, 0)]
    table = spark.createDataFrame(lines, "conv int, n int, line string, row int")
    whole, parts = ([r for r in transcripts.recover_turns(transcripts.in_parts(table, "conv", "n", size, 8), ["conv", "part"]).collect()] for size in (512, 7))
    assert len(whole) == 2 and len(parts) == 44 and any(r.continues for r in parts)
    text = "".join(r.rendered for r in sorted(parts, key=lambda r: r.row.part) if r.row.conv == 7)
    assert [text, ""] == [r.rendered for r in sorted(whole, key=lambda r: r.row.conv)]
    assert sum(len(r.roles) - r.continues for r in parts) == 150


def test_toxicity_chain_on_held_out_rows(spark):
    """Made-up texts: toxic ones hold one of five invented insults."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    text = lambda bad: " ".join([*rng.choices(words, k=30), *([rng.choice(["zork", "zorg", "zurk", "zirk", "zerk"])] if bad else [])])
    rows = [(i, text(i % 6 == 0), i % 6 == 0) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, bad boolean")
    labels = docs.where("doc_id < 800").select("doc_id", F.lit(0).alias("junk"), F.col("bad").cast("int").alias("toxic"))
    scored = toxicity.classify(docs.where("doc_id >= 800"), toxicity.train(docs, labels, ["junk", "toxic"]), ["bad"])
    right = [(r.scores[1] >= 0.5) == r.row.bad for r in scored.collect()]
    assert np.mean(right) > 0.98


def test_empty_tables(spark, empty, tmp_path):
    tokens.write_planes(empty, str(tmp_path / "none"), tokens.default_tokenizer())
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    counted = quality.with_counts(empty, ["doc_id", "lang"])
    results = [
        tokens.read_planes(spark, str(tmp_path / "none")), similar.near_duplicates(empty), repeats.remove_repeats(empty),
        contamination.find_leaks(empty, empty.withColumn("item_id", F.lit(1)), ["doc_id"]), mixing.mixed(empty),
        quality.judge(counted, quality.calibrate(counted, labels)), personal.find_personal_data(empty, ["doc_id"]),
        licenses.find_licenses(empty, ["doc_id"]), transcripts.recover_turns(empty, ["doc_id"]),
        toxicity.classify(empty, toxicity.train(empty, labels, ["toxic"]), ["doc_id"]),
    ]
    assert [r.count() for r in results] == [0] * len(results)
