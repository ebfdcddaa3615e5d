"""Runs of words that repeat with a period, as stuck generators and scraped menus leave them.

A *run* is a longest stretch of words that are equal to the words ``period``
places on, at least ``EXPONENT`` periods and ``LEAST_WORDS`` words long; its
period is the smallest one it has.

Periods below ``DIRECT`` are found by comparing the words with themselves
shifted by every such lag. Longer ones are found scale by scale: for periods
from ``s`` to ``2 s - 1`` every place gets a fingerprint of its next ``2 s``
words, and every window of ``s`` places picks its least fingerprint. Inside a
run the picks repeat at exactly the period, and a fingerprint at least a period
long occurs nowhere in between, so two successive equal picks are a seed. Seeds
are extended on the words themselves. The work per text grows with its length
times the square of the logarithm of its length.

All texts of a batch lie in one array, with separators that equal nothing.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import compress, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import map_texts
from fleetlens.llm.hashing import mix

EXPONENT, LEAST_WORDS = 4, 6
DIRECT = 16  # a power of two
_ORDER = np.uint64(0x9FB21C651E98DF25)


def _equal_at(words: np.ndarray, lag: int) -> np.ndarray:
    """Start, length and period of the stretches that equal themselves ``lag`` words on."""
    equal = np.zeros(len(words) - lag + 2, np.int8)
    equal[1:-1] = words[:-lag] == words[lag:]
    edges = np.flatnonzero(np.diff(equal))
    starts, lengths = edges[::2], edges[1::2] - edges[::2] + lag
    long = lengths >= max(LEAST_WORDS, EXPONENT * lag)
    return np.stack([starts[long], lengths[long], np.full(long.sum(), lag)], axis=1)


def _seeds(prints: np.ndarray, scale: int) -> np.ndarray:
    """Distance and place of successive equal window minima, ``scale`` to ``2 scale - 1`` apart."""
    low = np.uint64((1 << len(prints).bit_length()) - 1)
    least = (prints & ~low) | np.arange(len(prints), dtype=np.uint64)  # ties go to the first place
    width = 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    picks = (least & low).astype(np.int64)
    picks = picks[np.diff(picks, prepend=-1) != 0]
    found = prints[picks]
    order = np.argsort(found, kind="stable")
    gaps = np.diff(picks[order])
    pairs = (np.diff(found[order]) == 0) & (gaps >= scale) & (gaps < 2 * scale)
    return np.stack([gaps[pairs], picks[order][:-1][pairs]], axis=1)


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays agree, read in growing pieces."""
    done, step, n = 0, 64, min(len(a), len(b))
    while done < n:
        differ = a[done : min(n, done + step)] != b[done : min(n, done + step)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return n


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in an array of word numbers: rows of start, length and period, in order.

    ``longest`` bounds the words of one text; separators between texts are
    numbers that occur once.
    """
    found = [_equal_at(words, lag) for lag in range(1, min(DIRECT, longest // EXPONENT + 1))]
    seeds, scale, prints = [np.empty((0, 2), np.int64)], 1, mix(words.astype(np.uint64))
    while EXPONENT * scale <= longest:
        prints = mix(prints[:-scale] * _ORDER + prints[scale:])
        if scale >= DIRECT:
            seeds.append(_seeds(prints, scale))
        scale *= 2
    seeds = np.unique(np.concatenate(seeds), axis=0)
    known, end = 0, 0
    for lag, at in seeds.tolist():
        if lag == known and at < end:
            continue  # lies in the stretch found last
        before = _agree(words[:at][::-1], words[lag : at + lag][::-1])
        known, end = lag, at + _agree(words[at:], words[at + lag :])
        length = end - at + before + lag
        if length >= EXPONENT * lag:
            found.append(np.array([[at - before, length, lag]]))
    if not found:
        return np.empty((0, 3), np.int64)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also repeats at multiples of its period.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[str | None]) -> list[list]:
    """Starts, lengths and periods of each text's runs, and its words without the repeats."""
    split = [(text or "").encode().split() for text in texts]  # cuts at exactly the ASCII white space
    numbers, separators = defaultdict(count().__next__), count(-1, -1)
    flat: list[int] = []
    for words in split:
        flat.extend(map(numbers.__getitem__, words))
        flat.append(next(separators))
    sizes = np.array([len(words) for words in split])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    runs = find_runs(np.array(flat, np.int64), int(sizes.max(initial=0)))
    repeats = np.zeros(len(flat) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats) == 0
    cuts = np.searchsorted(runs[:, 0], begins)
    out: list[list] = [[], [], [], []]
    for k, words in enumerate(split):
        own = runs[cuts[k] : cuts[k + 1]]
        if len(own):
            words = compress(words, kept[begins[k] : begins[k + 1]].tolist())
        for column, values in zip(out, ((own[:, 0] - begins[k]).tolist(), own[:, 1].tolist(), own[:, 2].tolist(), b" ".join(words).decode())):
            column.append(values)
    return out


def collapse_runs(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (the columns ``keep``), ``runs`` and ``collapsed`` for every row of ``docs``.

    ``runs`` holds each run's ``start`` (number of its first word, from 0),
    ``length`` and ``period`` in words, by start, then period. ``collapsed`` is
    the text without the words that a run repeats after its first period, joined
    by single spaces. Null and empty texts have no runs and collapse to the
    empty text. Rows are judged alone, so repeated rows and ids give repeated
    results.
    """
    fields = {"start": "array<bigint>", "length": "array<bigint>", "period": "array<bigint>", "collapsed": "string"}
    return map_texts(docs, keep, fields, _collapse).select("row", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def strongest(runs: Column) -> Column:
    """The run that repeats most often for its period, the first of equal ones; null without runs."""
    return F.reduce(runs, F.get(runs, 0), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
