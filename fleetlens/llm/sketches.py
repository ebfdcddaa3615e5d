"""Near duplicates by HyperMinHash sketches of word shingles.

1. Every document gets a sketch: its shingle hashes fall into ``BUCKETS``
   buckets, and each bucket keeps of its least hash only the number of leading
   zeros and the next ten bits. Documents with equal shingle sets are one *node*.
2. Nodes that agree on one of ``BANDS`` bands of ``BAND_ROWS`` registers are
   candidates; empty buckets borrow a register for this, so short texts are
   found as surely as long ones. Two sets of similarity 0.8 miss each other
   about three times in a million.
3. Connected candidates form a group. Within it, a pair's similarity is
   estimated from the registers, less the matches expected by chance; likely
   pairs are verified on the shingles. Nodes already connected are not compared.

Groups of more than ``BLOCK`` nodes are dealt out in blocks that share a few
nodes; then only nodes outside a group's largest component meet the blocks of
the others. What a task holds is bounded. The work grows with the square of a
group only as far as its members are alike enough to be candidates and yet are
not connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import hashing
from fleetlens.llm.common import small_batches
from fleetlens.llm.graphs import components
from fleetlens.session import written

PERCENT = 80
SHINGLE_WORDS = 2
BUCKETS, MANTISSA = 256, 10
BANDS, BAND_ROWS = 42, 6
BLOCK, SHARED = 1024, 8
DOUBT = 6  # standard deviations that an estimate may lie below the threshold

_rng = np.random.default_rng(13)
_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(56)
# The order in which each empty bucket looks through all buckets for a register.
_PROBES = _rng.permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1)
_COLUMN = _rng.integers(0, 1 << 63, BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a sorted set of 64-bit hashes; 0 marks an empty bucket.

    The first 8 bits of a hash are its bucket. Of the least remainder in a
    bucket the register keeps the leading zeros and the bits after the first one.
    """
    ends = np.append(np.searchsorted(shingles, _STARTS), len(shingles))
    full = ends[1:] > ends[:-1]
    rest = (shingles[ends[:-1][full]] << np.uint64(8)) >> np.uint64(11)  # 53 bits are exact as doubles
    fraction, length = np.frexp(rest.astype(np.float64))
    tail = np.maximum((fraction * 2 - 1) * (1 << MANTISSA), 0).astype(np.int64)
    registers = np.zeros(BUCKETS, np.uint16)
    registers[full] = ((53 - length) << MANTISSA) + tail + 1
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per band of the registers of a non-empty set; the band's number is part of it."""
    full = registers > 0
    source, empty = np.arange(BUCKETS), np.flatnonzero(~full)
    source[empty] = _PROBES[empty, full[_PROBES[empty]].argmax(axis=1)]
    values = (registers[source].astype(np.uint64) | (source.astype(np.uint64) << np.uint64(16)))[: BANDS * BAND_ROWS]
    rows = hashing.mix(values + np.uint64(1)).reshape(BANDS, BAND_ROWS) * _COLUMN
    return hashing.mix(rows.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def estimate(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of one sketch to others, corrected for chance matches, and its standard error at the threshold.

    Two unlike buckets hold least values with densities ``a exp(-ax)`` and
    ``b exp(-bx)``; a register covers about ``0.72 x / 2**MANTISSA`` around ``x``,
    so they match by chance with probability ``0.72 ab / (a + b)**2 / 2**MANTISSA``.
    """
    used = np.maximum(np.count_nonzero((others > 0) | (one > 0), axis=1), 1)
    matches = np.count_nonzero((others == one) & (one > 0), axis=1) / used
    chance = 0.72 * size * sizes / (size + sizes) ** 2 / (1 << MANTISSA)
    share = PERCENT / 100
    return (matches - chance) / (1 - chance), np.sqrt(share * (1 - share) / used)


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``percent`` in a hundred."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return 100 * common >= percent * (len(a) + len(b) - common)


def connect(sets: list[np.ndarray], registers: np.ndarray, part: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Verified links between ``left`` and ``right`` that join different parts, until no further pair does.

    ``part`` numbers the sets that are known to be connected; it is updated.
    """
    sizes, links = np.array([len(s) for s in sets]), []
    for i in left:
        others = right[part[right] != part[i]]
        ratio = 100 * np.minimum(sizes[others], sizes[i]) >= PERCENT * np.maximum(sizes[others], sizes[i])
        others = others[ratio]
        if not len(others):
            continue
        likely, error = estimate(registers[i], registers[others], sizes[i], sizes[others])
        for j in others[likely >= PERCENT / 100 - DOUBT * error]:
            if part[i] != part[j] and similar(sets[i], sets[j]):
                links.append((i, j))
                part[part == part[j]] = part[i]
    return links


def _sketched(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                s = hashing.shingles((text or "").encode().lower(), SHINGLE_WORDS)  # lowers A to Z only
                registers = sketch(s)
                rows.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), registers.tobytes(), band_keys(registers))
                            if len(s) else (0, None, None, None))
            yield batch.assign(**dict(zip(["n_shingles", "digest", "registers", "bands"], map(list, zip(*rows)))))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return small_batches(docs.select("doc_id", "text")).mapInPandas(
        sign, f"doc_id {kind}, n_shingles bigint, digest binary, registers binary, bands array<bigint>")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked when their sets of two-word shingles (A to Z in lower
    case) have a Jaccard similarity of 0.8 or more; ``component_id`` is the least
    ``doc_id`` that links lead to, and ``kept`` marks the document that has it.
    A text of one word is one shingle. Null texts and texts without words have
    no shingles and link to nothing. Repeated rows are copies of each other and
    are all kept or all dropped; a null ``doc_id`` counts as greater than all ids.
    """
    signed = written(_sketched(docs), "sketches")
    nodes = written(
        signed.where("digest is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.first("registers").alias("registers"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "nodes")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    # Written, so that both sides of the join are plain tables, of which Spark can split a very common band.
    leads = written(banded.groupBy("band").agg(F.min("node").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "leads")
    groups = written(components(banded.join(leads, "band").select(F.col("node").alias("a"), F.col("lead").alias("b"))), "groups")

    roots = _connected(_group_sets(docs, nodes, groups))
    placed = nodes.select("node", "digest", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Written like the leads: the nodes of one component may be most of all.
    heads = written(placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "heads")
    named = placed.join(heads, "root").select("digest", "component_id")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _group_sets(docs: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``grp``, ``n_blocks``, ``node``, ``registers`` and ``shingles`` of every node that has candidates."""
    blocks = written(groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks")), "blocks")
    wanted = groups.join(blocks, "root").join(nodes, "node").select(
        "first_id", "digest", "registers", "node", F.col("root").alias("grp"), "n_blocks")

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [hashing.shingles((t or "").encode().lower(), SHINGLE_WORDS).tobytes() for t in batch.pop("text")]
            # Where a doc_id is repeated, only the text with the node's own shingles counts.
            own = [hashlib.blake2b(s, digest_size=16).digest() == bytes(d) for s, d in zip(sets, batch.pop("digest"))]
            yield batch.assign(shingles=sets)[own]

    texts = docs.select(F.col("doc_id").alias("_id"), "text")
    found = texts.join(wanted, F.col("_id").eqNullSafe(F.col("first_id"))).select("grp", "n_blocks", "node", "registers", "digest", "text")
    return written(found.mapInPandas(shingle, "grp bigint, n_blocks int, node bigint, registers binary, shingles binary"), "shingle-sets")


def _links(dealt: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` found in each ``task``, ``grp`` and ``block``.

    ``side`` tells what a row is compared with: 0 with all others, 1 with 2 only.
    Rows of one ``part`` are known to be connected.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 2), np.int64)]
        for _, g in rows.drop_duplicates(["grp", "block", "node", "side"]).groupby(["grp", "block"]):
            nodes, side, part = g["node"].to_numpy(), g["side"].to_numpy(), g["part"].to_numpy().copy()
            sets = [np.frombuffer(s, np.uint64) for s in g["shingles"]]
            registers = np.frombuffer(b"".join(g["registers"]), np.uint16).reshape(len(g), BUCKETS)
            everyone = np.arange(len(g))
            left, right = (everyone, everyone) if not side[0] else (everyone[side == 1], everyone[side == 2])
            links = connect(sets, registers, part, left, right)
            found.append(nodes[np.array(links, np.int64).reshape(-1, 2)])
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return written(dealt.groupBy("task").applyInPandas(compare, "a bigint, b bigint"), "links")


def _connected(sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all nodes with a link."""
    tasks = max(1, sets.count() // BLOCK)
    small, own = F.col("n_blocks") == 1, F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    by_group = F.pmod(F.xxhash64("grp"), F.lit(tasks))
    alone = sets.where(small).withColumns({"block": F.lit(0).cast("bigint"), "task": by_group})
    large = sets.where(~small)
    # The few nodes that all blocks of a group share connect what the blocks find.
    order = Window.partitionBy("grp").orderBy(F.xxhash64("node"), "node")
    shared = large.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SHARED).drop("place")
    dealt = large.withColumn("block", own).unionByName(
        shared.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks").cast("bigint") - 1))))
    first = alone.unionByName(dealt.withColumn("task", F.xxhash64("grp", "block"))).withColumns({"side": F.lit(0), "part": F.col("node")})
    links = _links(first)
    if large.isEmpty():
        return components(links)

    # Nodes outside the largest component of a large group meet every block of it.
    parts = written(components(links), "parts")
    placed = written(large.select("grp", "n_blocks", "node").join(parts, "node", "left").withColumn("part", F.coalesce("root", "node")).drop("root"), "placed")
    main = placed.groupBy("grp", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("grp").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    outside = placed.join(main, "grp").where("part <> main").drop("main")
    slices = outside.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("bigint").alias("n_slices"))
    full = large.drop("n_blocks").join(placed.drop("grp"), "node")
    every_slice, every_block = (F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n).cast("bigint") - 1)) for n in ("n_slices", "n_blocks"))
    met = full.join(slices, "grp")
    rows = met.withColumns({"slice": every_slice, "block": own, "side": F.lit(2)}).unionByName(
        met.join(outside.select("node"), "node", "left_semi").withColumn("slice", F.pmod(F.xxhash64("node", F.lit(1)), F.col("n_slices")))
        .withColumn("block", every_block).withColumn("side", F.lit(1)))
    more = _links(rows.withColumn("task", F.xxhash64("grp", "slice", "block")))
    return components(links.union(more))
