"""Jaccard join of documents over five-word shingles, with Bayesian pruning of candidates.

1. Documents with the same set of shingles form a *class*; classes, not
   copies, are compared.
2. Each class gets MinHash values. Classes that agree on one of ``BANDS`` bands
   of ``BAND_ROWS`` values are linked as candidates; two sets of similarity
   0.8 miss each other with a probability under 1 in 100,000.
3. Connected candidates are compared in blocks of bounded size. A pair's
   MinHash values are read a few at a time; after each step the pair is dropped
   if the posterior probability of reaching the threshold is below
   ``TOLERANCE``. The rest is verified on the shingles themselves.
4. Blocks return counts and spanning links, never the pairs, so the tables
   between the steps grow with the documents.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import hashing
from fleetlens.llm.common import small_batches
from fleetlens.llm.graphs import components
from fleetlens.session import written

THRESHOLD = 0.8
SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 40, 6
STEP = 24
TOLERANCE = 1e-7
BLOCK = 1024
TASK = ["large", "task", "i", "j"]

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 31, (BANDS * BAND_ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, (BANDS * BAND_ROWS, 1), np.uint32)
_COLUMN = _rng.integers(0, 1 << 63, BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set of shingle hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 1024):
        np.minimum(least, (short[k : k + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band; the band's number is part of it."""
    rows = signature.reshape(BANDS, BAND_ROWS).astype(np.uint64) * _COLUMN
    return hashing.mix(rows.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _with_bands(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests, bands = [], []
            for text in batch.pop("text"):
                s = hashing.shingles((text or "").encode(), SHINGLE_WORDS)
                digests.append(_digest(s) if len(s) else None)
                bands.append(band_keys(minhash(s)) if len(s) else None)
            yield batch.assign(digest=digests, bands=bands)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInPandas(sign, f"doc_id {kind}, digest binary, bands array<bigint>")


@lru_cache
def least_matches(threshold: float) -> tuple[int, ...]:
    """Matching values needed after each step for a pair to stay.

    With a uniform prior, ``m`` matches of ``n`` leave a Beta posterior; its
    mass above the threshold is a binomial lower tail. One-byte values also
    match by chance, once in 256.
    """
    p, needed = threshold + (1 - threshold) / 256, []
    for n in range(STEP, BANDS * BAND_ROWS + 1, STEP):
        tail, m = 0.0, -1
        while tail < TOLERANCE:
            m += 1
            tail += math.comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        needed.append(m)
    return tuple(needed)


def compare(sets: list[np.ndarray], copies: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set to others (counted with their copies) and its local root.

    Compares the sets numbered ``left`` with those numbered ``right``, or all
    pairs within ``left`` when both are the same.
    """
    signatures = np.stack([minhash(s).astype(np.uint8) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
    has = np.zeros(numbers.max() + 1, bool)
    pairs = []
    same = left is right
    for at, i in enumerate(left):
        others = right[at + 1 :] if same else right
        matches = np.zeros(len(others), np.int64)
        for step, needed in enumerate(least_matches(threshold)):
            cut = slice(step * STEP, (step + 1) * STEP)
            matches += np.count_nonzero(signatures[others, cut] == signatures[i, cut], axis=1)
            stay = matches >= needed
            others, matches = others[stay], matches[stay]
            if not len(others):
                break
        if not len(others):
            continue
        own = numbers[ends[i] - sizes[i] : ends[i]]
        has[own] = True
        common = np.array([np.count_nonzero(has[numbers[ends[j] - sizes[j] : ends[j]]]) for j in others])
        has[own] = False
        others = others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9]
        links[i] += copies[others].sum()
        links[others] += copies[i]
        pairs.append(np.stack([np.full(len(others), i), others]))
    if pairs:
        a, b = np.concatenate(pairs, axis=1)
        while True:  # spread the least number over each linked group
            before = root.copy()
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            root = root[root]
            if (root == before).all():
                break
    return links, root


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``n_links``, ``n_copies``.

    ``n_links`` counts the other documents whose shingle sets have a Jaccard
    similarity of ``threshold`` or more; ``n_copies`` those with the same set.
    ``class_id`` is the least ``doc_id`` among all documents connected by links.
    Texts under five words are one shingle. Documents without words, null
    texts included, link to nothing and are their own class. Repeated rows are
    copies of each other. Columns other than ``doc_id`` and ``text`` are not read.
    """
    signed = written(_with_bands(docs), "signatures")
    classes = written(
        signed.where("digest is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")

    banded = classes.select("node", F.explode("bands").alias("band"))
    # Aggregates are written before they are joined: Spark splits a very common key only between plain tables.
    leads = written(banded.groupBy("band").agg(F.min("node").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1"), "leads")
    groups = written(components(banded.join(leads, "band").select(F.col("node").alias("a"), F.col("lead").alias("b"))), "groups")

    linked = _compare_groups(docs, classes, groups, threshold)
    roots = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    placed = (
        classes.drop("bands").join(links, "node", "left").join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    heads = written(placed.groupBy("root").agg(F.min("first_id").alias("class_id")), "heads")
    named = placed.join(heads, "root").select("digest", "class_id", "copies", "links")
    return signed.drop("bands").join(named, "digest", "left").select(
        "doc_id", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        (F.coalesce("copies", F.lit(1)) - 1).alias("n_copies"))


def _compare_groups(docs: DataFrame, classes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``node``, ``root``, ``links``: a row for each node and pair of blocks it was compared in."""
    blocks = written(groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks")), "blocks")
    wanted = groups.join(blocks, "root").join(classes.drop("bands"), "node").select(
        F.col("first_id").alias("doc_id"), "digest", "node", F.col("root").alias("grp"), "n_blocks", "copies")

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [hashing.shingles((t or "").encode(), SHINGLE_WORDS) for t in batch.pop("text")]
            # Where a doc_id is repeated, only the text with the class's own shingles counts.
            right = [len(s) > 0 and _digest(s) == bytes(d) for s, d in zip(sets, batch.pop("digest"))]
            yield batch.assign(shingles=[s.tobytes() for s in sets])[right]

    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    sets = texts.join(wanted, F.col("_id").eqNullSafe(F.col("doc_id"))).select("node", "grp", "n_blocks", "copies", "digest", "text").mapInPandas(
        shingle, "node bigint, grp bigint, n_blocks int, copies bigint, shingles binary")
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, i, j), g in rows.drop_duplicates(["grp", "i", "j", "node"]).groupby(["grp", "i", "j"]):
            sets, nodes = [np.frombuffer(s, np.uint64) for s in g["shingles"]], g["node"].to_numpy()
            order = np.argsort(nodes)
            sets, nodes, g = [sets[k] for k in order], nodes[order], g.iloc[order]
            left = np.flatnonzero((g["own"] == i).to_numpy())
            right = left if i == j else np.flatnonzero((g["own"] == j).to_numpy())
            n, root = compare(sets, g["copies"].to_numpy(), left, right, threshold)
            found.append(pd.DataFrame({"node": nodes, "root": nodes[root], "links": n}))
        return pd.concat(found) if found else pd.DataFrame({"node": [], "root": [], "links": []}, dtype="int64")

    tasked = in_blocks(sets, max(1, groups.count() // BLOCK))
    return written(tasked.groupBy(*TASK).applyInPandas(links, "node bigint, root bigint, links bigint"), "links")


def in_blocks(sets: DataFrame, tasks: int) -> DataFrame:
    """A row for each node and pair of blocks ``i``, ``j`` it is compared in; rows that agree on ``TASK`` are one task.

    Most groups are tiny: those of one block share ``tasks`` tasks. In larger
    groups each pair of blocks is a task of its own, so that what a task holds
    does not grow with the group.
    """
    own, large = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int"), F.col("n_blocks") > 1
    return (
        sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
        .withColumn("large", large).withColumn("task", F.when(large, F.col("grp")).otherwise(F.pmod(F.xxhash64("grp"), F.lit(tasks))))
        .drop("n_blocks", "other")
    )
