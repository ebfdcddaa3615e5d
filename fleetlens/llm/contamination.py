"""Benchmark passages in training documents, found with suffix arrays.

Documents are searched shard by shard: the words of a shard (one Arrow batch)
become numbers, and its suffixes are sorted by their first words. Every suffix
of every benchmark item is then looked up by binary search, which gives all
verbatim matches and their places. A suffix that starts with a word unknown to
the benchmark cannot match, so only stretches of known words enter the array.

The benchmark is sent to the executors in blocks of bounded size. Each block is
one more pass over the documents within the same task; nothing is shuffled.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import small_batches

WINDOW = 10
BLOCK_BYTES = 32 << 20

# Letters A-Z become lower case; digits, letters and all non-ASCII bytes stay; the rest separates words.
_FOLD = bytes(c if c > 0x7F or chr(c).isdigit() or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case (ASCII letters only); none for null."""
    return (text or "").encode().translate(_FOLD).split()


class Probe:
    """The suffixes of one block of benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple], window: int):
        self.window, self.vocabulary = window, {}
        keys: dict[tuple, list[tuple[str, int, int]]] = {}
        for row, (name, text) in enumerate(items):
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split_words(text)]
            size = min(window, len(words))
            for k in range(len(words) - size + 1 if words else 0):
                keys.setdefault(tuple(words[k : k + size]), []).append((str(name), row, k))
        self.sizes = np.array([len(k) for k in keys], np.int64)
        self.origins = list(keys.values())  # item, its row and the window's place in it
        pad = lambda fill: np.array([k + (fill,) * (window - len(k)) for k in keys], ">u4").reshape(-1, window)
        # A short item matches every suffix between its words followed by nothing and by anything.
        self.low, self.high = _as_keys(pad(0)), _as_keys(pad(0xFFFFFFFF))

    def search(self, texts: list[list[int]]) -> Iterator[tuple[int, int, int]]:
        """``(text, window, word)`` for every place where a benchmark window occurs."""
        lengths = np.array([len(t) + 1 for t in texts])
        words = np.zeros(lengths.sum() + self.window, np.uint32)  # a 0 ends each text
        starts = np.cumsum(lengths) - lengths
        for s, t in zip(starts, texts):
            words[s : s + len(t)] = t
        if not len(self.sizes):
            return np.zeros((3, 0), np.int64)
        gaps = np.flatnonzero(words == 0)
        places = np.arange(len(words) - self.window)
        known = gaps[np.searchsorted(gaps, places)] - places
        places = places[known >= self.sizes.min()]
        suffixes = _as_keys(np.lib.stride_tricks.sliding_window_view(words, self.window)[places].astype(">u4"))
        order = np.argsort(suffixes, kind="stable")
        suffixes, places = suffixes[order], places[order]
        low, high = np.searchsorted(suffixes, self.low, "left"), np.searchsorted(suffixes, self.high, "right")
        n = high - low
        which = np.repeat(np.arange(len(n)), n)
        found = places[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
        text = np.searchsorted(starts, found, "right") - 1
        return np.stack([text, which, found - starts[text]])


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian words as byte strings, which compare in the order of the words."""
    return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}").ravel()


def _longest(hits: list[tuple[int, int, int]], origins: list) -> list[tuple[str, int, int]]:
    """Longest matches of one text, as item, first word and number of words.

    ``hits`` are the place, number and size of each window found, by place.
    Windows that follow each other in the text and in the item are one match;
    matches inside a longer one of the same item are left out.
    """
    runs: dict[tuple[str, int, int], list[list[int]]] = {}
    for place, window, size in hits:
        for name, row, at in origins[window]:
            found = runs.setdefault((name, row, place - at), [])
            if found and place <= found[-1][1] - size + 1:
                found[-1][1] = place + size
            else:
                found.append([place, place + size])
    matches, reach = [], {}
    for name, start, end in sorted(((name, *run) for (name, _, _), found in runs.items() for run in found), key=lambda m: (m[0], m[1], -m[2])):
        if end > reach.get(name, -1):
            matches.append((name, start, end - start))
            reach[name] = end
    return matches


def _merge(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping and adjoining spans ``[start, end)`` made one."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """Verbatim matches of ``window`` words or more between documents and benchmark items.

    Returns for every document ``row`` (its columns ``keep`` as a struct),
    ``n_words``, ``n_hit`` (words inside a match), ``spans`` (the longest runs
    of such words, as start and end positions), ``items`` (the matching
    ``item_id`` values as strings, sorted and distinct) and ``matches``: the
    longest match with each item at each place, as ``item``, ``start`` (number
    of its first word in the document) and ``length`` in words. An item of fewer words
    than ``window`` matches as a whole. Null and empty texts have no words and
    match nothing; an empty benchmark matches nothing.
    """
    texts = benchmark.select("item_id", "text").where("text is not null")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text") + 32), F.lit(0))).first()[0]
    n_blocks = 1 + size // BLOCK_BYTES
    context = docs.sparkSession.sparkContext

    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    found = docs.select(row, "text", F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
                        F.expr("cast(array() as array<array<bigint>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"),
                        F.expr("cast(array() as array<struct<item:string,start:bigint,length:bigint>>)").alias("matches"))
    schema = found.schema
    for k in range(n_blocks):
        block = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()
        probe = context.broadcast(pickle.dumps(Probe([tuple(r) for r in block], window)))
        found = small_batches(found).mapInArrow(_searcher(probe, last=k == n_blocks - 1), schema)
    return found.drop("text")


def _searcher(probe, last: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pickle.loads(probe.value)
        number = block.vocabulary.get
        for batch in batches:
            numbered = [list(map(number, split_words(t.as_py()), repeat(0))) for t in batch.column("text")]
            spans, matches = batch.column("spans").to_pylist(), batch.column("matches").to_pylist()
            text, which, place = block.search(numbered)
            hits: dict[int, list[tuple[int, int, int]]] = {}
            for t, p, w, n in sorted(zip(text.tolist(), place.tolist(), which.tolist(), block.sizes[which].tolist())):
                hits.setdefault(t, []).append((p, w, n))
            for t, found in hits.items():
                spans[t] = _merge(spans[t] + [[p, p + n] for p, _, n in found])
                matches[t] += [dict(zip(("item", "start", "length"), m)) for m in _longest(found, block.origins)]
            items = [{m["item"] for m in x} for x in matches]
            kind = batch.schema
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), pa.nulls(batch.num_rows, pa.string()) if last else batch.column("text"),
                pa.array([len(n) for n in numbered], pa.int64()), pa.array([sum(e - s for s, e in x) for x in spans], pa.int64()),
                pa.array(spans, kind.field("spans").type), pa.array([sorted(x) for x in items], kind.field("items").type),
                pa.array(matches, kind.field("matches").type),
            ], names=kind.names)

    return search
