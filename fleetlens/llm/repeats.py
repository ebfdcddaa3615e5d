"""Removing text that an earlier document already has, byte by byte.

A byte goes when some string of ``WIDTH`` bytes around it also starts in a
document with a smaller ``doc_id``. All suffixes of a large corpus cannot be
sorted in one place, so they are dealt out first:

1. Every window of ``WIDTH`` bytes is keyed by its *anchor*, the least of the
   hashes of the short strings inside it. Equal windows have equal anchors, and
   neighbouring windows mostly share theirs, so a text falls into few segments.
   Strings that are common in the corpus are passed over as anchors where a
   rarer one is at hand, so that no anchor gathers a large part of the corpus.
2. Segments are sent to the bin of their anchor. Within a task equal segments
   travel once.
3. Each bin sorts its windows, that is, the suffixes of its segments up to
   ``WIDTH`` bytes. Equal ones lie together, earliest document first; the first
   of them is the earlier match of all others. How far a match reaches beyond
   ``WIDTH`` bytes is not needed, as the windows that follow show it.
4. Covered ranges return to their rows and are cut out. ``doc_id`` only says
   which document is earlier; rows are told apart by their texts, too, since
   ids can be null or repeated.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import hashing
from fleetlens.llm.common import small_batches

WIDTH = 50
ANCHOR = 8
BIN_BYTES = 4 << 20
PARCEL_BYTES = 16 << 20
AGAIN = 0x80
SAMPLE = 64
BUCKETS = 1 << 20
COMMON = np.uint64(1 << 63)


def _row_keys(owners: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Keys under which rows meet their ranges; a mark of the text spreads the rows of one id."""
    return hashing.mix(hashing.mix(owners.astype(np.uint64)) + marks.astype(np.uint64))


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes starting at each position, with the top bit free."""
    sums = hashing.prefix_sums(data)
    return hashing.ranges(sums, slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None)) >> np.uint64(1)


def _window_anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least hash in every window and its place; doubling steps make the cost independent of the width."""
    low = np.uint64(0xFFFF)
    least = (hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low)
    span, size = WIDTH - ANCHOR + 1, 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = span - size
    least = np.minimum(least[:-rest], least[rest:]) if rest else least
    windows = np.arange(len(least))
    return least >> np.uint64(16), windows + (((least & low).astype(np.int64) - windows) & 0xFFFF)


def _common(docs: DataFrame) -> np.ndarray:
    """Buckets of anchor hashes that are common in a fixed 1/``SAMPLE`` of the documents.

    This only balances the bins; results do not depend on it. At most
    ``BUCKETS`` flags reach the driver, whatever the size of the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                data = np.frombuffer((text or "").encode(), np.uint8)
                if len(data) >= WIDTH:
                    seen[np.unique(_anchor_hashes(data) >> np.uint64(43)).astype(np.int64)] += 1
        hit = np.flatnonzero(seen > 1)
        yield pd.DataFrame({"bucket": hit, "n": seen[hit]})

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select("text")
    counts = sample.mapInPandas(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    limit = F.greatest(F.lit(4), F.lit(sample.count() // 500))
    flags = np.zeros(BUCKETS, bool)
    flags[[r.bucket for r in counts.where(F.col("n") > limit).select("bucket").collect()]] = True
    return flags


def _segments(text: bytes, common: np.ndarray) -> np.ndarray:
    """The runs of windows with the same anchor.

    Rows: anchor, content hash, first window, number of windows, and the
    anchor's offset in the content (plus ``AGAIN`` if it occurs there again).
    """
    data = np.frombuffer(text, np.uint8)
    if len(data) < WIDTH:
        return np.zeros((5, 0), np.uint64)
    sums = hashing.prefix_sums(data)
    hashes = hashing.ranges(sums, slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None)) >> np.uint64(1)
    hashes |= common[(hashes >> np.uint64(43)).astype(np.int64)] * COMMON
    anchors, places = _window_anchors(hashes)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    windows = np.diff(np.append(first, len(anchors)))
    content = hashing.ranges(sums, first, first + windows + WIDTH - 1)
    offset = places[first] - first + AGAIN * (places[first] != places[first + windows - 1])
    return np.stack([anchors[first], content, *(x.astype(np.uint64) for x in (first, windows, offset))])


def _deal(docs: DataFrame, common, n_bins: int) -> DataFrame:
    """Segments by bin: ``bin``, numbers of segments and of different contents, and a compressed ``parcel``."""
    def parcels(owners: np.ndarray, marks: np.ndarray, texts: list[bytes], compressor) -> pa.RecordBatch:
        found = [_segments(t, common.value) for t in texts]
        doc = np.repeat(np.arange(len(texts)), [f.shape[1] for f in found])
        anchor, content, first, windows, offset = np.concatenate(found, axis=1)
        bins = (hashing.mix(anchor) % np.uint64(n_bins)).astype(np.int64)
        order = np.argsort(bins, kind="stable")
        rows = []
        for part in np.split(order, np.flatnonzero(np.diff(bins[order])) + 1) if len(order) else []:
            _, one, which = np.unique(content[part], return_index=True, return_inverse=True)
            # Contents are numbered as they come, and numbers sent as differences: both compress well.
            place = np.argsort(np.argsort(one))
            one = part[np.sort(one)]
            pieces = [texts[d][f : f + w + WIDTH - 1] for d, f, w in zip(doc[one].tolist(), first[one].tolist(), windows[one].tolist())]
            numbers = [np.diff(x.astype("<i8"), prepend=0).tobytes() for x in (owners[doc[part]], first[part], place[which])]
            sizes = [marks[doc[part]].astype("<u2").tobytes(), windows[one].astype("<u4").tobytes(), offset[one].astype("u1").tobytes()]
            rows.append((int(bins[part[0]]), len(part), len(one), compressor.compress(b"".join([*numbers, *sizes, *pieces]))))
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["bin", "n", "m", "parcel"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, owners, marks, texts, held = zstandard.ZstdCompressor(level=6), [], [], [], 0
        for batch in batches:
            owners.append(batch.column(0).to_numpy())
            marks.append(batch.column(1).to_numpy())
            texts += [t.as_py() for t in batch.column(2)]
            held += batch.nbytes
            if held >= PARCEL_BYTES:
                yield parcels(np.concatenate(owners), np.concatenate(marks), texts, compressor)
                owners, marks, texts, held = [], [], [], 0
        if texts:
            yield parcels(np.concatenate(owners), np.concatenate(marks), texts, compressor)

    return small_batches(docs).mapInArrow(deal, "bin bigint, n bigint, m bigint, parcel binary")


def _open(parcels: pd.DataFrame) -> tuple:
    """A bin's segments and their different contents.

    Owner, first window, content number and text's mark of each segment; number of windows,
    anchor's offset and bytes of each content.
    """
    numbers: dict[bytes, int] = {}
    decompress = zstandard.ZstdDecompressor().decompress
    segments, contents = [], []
    for n, m, parcel in zip(parcels["n"], parcels["m"], parcels["parcel"]):
        data, at = decompress(parcel), 26 * n + 5 * m
        owner, first, which = np.cumsum(np.frombuffer(data, "<i8", 3 * n).reshape(3, n), axis=1)
        mark = np.frombuffer(data, "<u2", n, 24 * n)
        windows, offset = np.frombuffer(data, "<u4", m, 26 * n).astype(np.int64), np.frombuffer(data, "u1", m, 26 * n + 4 * m).astype(np.int64)
        ends = (at + np.cumsum(windows + WIDTH - 1)).tolist()
        known = len(numbers)
        number = np.array([numbers.setdefault(data[a:b], len(numbers)) for a, b in zip([at, *ends], ends)], np.int64)
        new = number >= known
        segments.append((owner, first, number[which], mark))
        contents.append((windows[new], offset[new]))
    return *map(np.concatenate, zip(*segments)), *map(np.concatenate, zip(*contents)), list(numbers)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    return times[which] > 1


def _may_share(texts: list[bytes], offset: np.ndarray) -> np.ndarray:
    """Which contents can have a window in common with another.

    They need the same anchor. A common window also reaches at least ``side``
    bytes to the left or to the right of it, so the bytes there must occur in
    another content too. A content that has its anchor twice can match any
    other with that anchor.
    """
    again, offset, side = offset >= AGAIN, offset % AGAIN, (WIDTH - ANCHOR) // 2
    lengths = np.array([len(t) for t in texts])
    left, right = offset >= side, offset + ANCHOR + side <= lengths
    keys = []
    for k in range(0, len(texts), 4096):  # bounds the tables of powers
        part = slice(k, k + 4096)
        sums = hashing.prefix_sums(np.frombuffer(b"".join(texts[part]), np.uint8))
        at = np.cumsum(lengths[part]) - lengths[part] + offset[part]
        start, end = at - side * left[part], at + ANCHOR + side * right[part]
        keys.append([hashing.ranges(sums, a, b) for a, b in ((at, at + ANCHOR), (start, at + ANCHOR), (at, end))])
    anchor, before, after = np.concatenate(keys, axis=1)
    found = np.isin(anchor, anchor[again])
    found[left] |= _repeated(before[left])
    found[right] |= _repeated(after[right])
    return found & _repeated(anchor)


def earlier_matches(texts: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``WIDTH`` bytes that a text of a smaller owner has: text, first window, windows.

    ``owners`` must ascend, so that positions in the joined text ascend too.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    windows = np.array([len(t) - WIDTH + 1 for t in texts])
    before = np.cumsum(windows) - windows
    text = np.repeat(np.arange(len(texts)), windows)
    places = np.arange(len(text)) + text * (WIDTH - 1)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, WIDTH)[places].view(f"S{WIDTH}").ravel()
    order = np.argsort(suffixes, kind="stable")
    ranked = suffixes[order]
    opens = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    # Within equal suffixes the smallest position is the first one; it is the earlier match of the others.
    previous = order[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    found = np.zeros(len(order) + 1, bool)
    found[order] = owners[text[previous]] < owners[text[order]]
    edge = np.zeros(len(order) + 1, bool)
    edge[before] = edge[-1] = True
    starts = np.flatnonzero(found[:-1] & (edge[:-1] | ~np.concatenate([[False], found[:-2]])))
    ends = np.flatnonzero(found[:-1] & (edge[1:] | ~found[1:])) + 1
    return text[starts], starts - before[text[starts]], ends - starts


def _ranges(parcels: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row key, start, end and CRC-32 of byte ranges that earlier documents have, from one bin."""
    owner, first, content, mark, windows, offset, texts = _open(parcels)
    earliest = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(earliest, content, owner)
    late = owner > earliest[content]
    keys = _row_keys(owner, mark)
    sums = np.fromiter(map(zlib.crc32, texts), np.uint32, len(texts))
    found = [(keys[late], first[late], first[late] + windows[content[late]] + WIDTH - 1, sums[content[late]])]

    several = np.flatnonzero(_may_share(texts, offset))
    if len(several):
        several = several[np.argsort(earliest[several], kind="stable")]
        text, start, n = earlier_matches([texts[k] for k in several], earliest[several])
        # Each run applies to all places where the earliest document has the content.
        places = np.flatnonzero(~late)
        places = places[np.argsort(content[places], kind="stable")]
        low, high = (np.searchsorted(content[places], several[text], side) for side in ("left", "right"))
        run = np.repeat(np.arange(len(text)), high - low)
        at = places[np.arange(len(run)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[run]]
        sums = np.array([zlib.crc32(texts[k][a : a + m + WIDTH - 1]) for k, a, m in zip(several[text].tolist(), start.tolist(), n.tolist())], np.uint32)
        found.append((keys[at], first[at] + start[run], first[at] + start[run] + n[run] + WIDTH - 1, sums[run]))
    return tuple(np.concatenate(x) for x in zip(*found))


def cut(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed runs, and what is left of a text without the given ranges."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) > 0 and gone[0])
    return int(np.count_nonzero(gone)), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that a document with a smaller ``doc_id`` already has.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes of the UTF-8 text).
    Repeats are judged on the texts as given, and never reach over the end of
    a document. Null texts are empty; texts under ``WIDTH`` bytes stay whole.
    ``doc_id`` is an integer; null counts as larger than all others. Rows with
    the same ``doc_id``, or none, take nothing from each other.
    """
    order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("owner")
    mark = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(0xFFFF)).alias("mark")
    texts = docs.select("doc_id", order, mark, F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_bins = 1 + size // BIN_BYTES
    common = docs.sparkSession.sparkContext.broadcast(_common(docs))

    def find(key: tuple, parcels: pd.DataFrame) -> pd.DataFrame:
        key, start, end, crc = _ranges(parcels)
        home = (key % np.uint64(n_bins)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        parts = [p for p in np.split(order, np.flatnonzero(np.diff(home[order])) + 1) if len(p)]
        return pd.DataFrame({"home": [home[p[0]] for p in parts], "keys": [key[p].tobytes() for p in parts],
                             "starts": [start[p].tobytes() for p in parts], "ends": [end[p].tobytes() for p in parts],
                             "crcs": [crc[p].tobytes() for p in parts]})

    found = _deal(texts.select("owner", "mark", "text"), common, n_bins).groupBy("bin").applyInPandas(
        find, "home bigint, keys binary, starts binary, ends binary, crcs binary")

    def finish(parcels: pd.DataFrame, ranges: pd.DataFrame) -> pd.DataFrame:
        open_parcel = zstandard.ZstdDecompressor().decompress
        names, keys, texts = (sum(x, []) for x in zip(*(pickle.loads(open_parcel(p)) for p in parcels["parcel"])))
        keys = np.array(keys, np.uint64)
        key, start, end, crc = (np.frombuffer(b"".join(ranges[c]), t) for c, t in (("keys", np.uint64), ("starts", np.int64), ("ends", np.int64), ("crcs", np.uint32)))
        order = np.argsort(key, kind="stable")
        key, start, end, crc = key[order], start[order], end[order], crc[order]
        low, high = (np.searchsorted(key, keys, side) for side in ("left", "right"))
        rows = []
        for text, a, b, shared in zip(texts, low, high, _repeated(keys)):
            starts, ends = start[a:b], end[a:b]
            if shared:  # Another text can have the same key: only ranges with this text's own bytes count.
                own = np.array([e <= len(text) and zlib.crc32(text[s:e]) == c for s, e, c in zip(starts.tolist(), ends.tolist(), crc[a:b].tolist())], bool)
                starts, ends = starts[own], ends[own]
            rows.append(cut(text, starts, ends))
        n_removed, n_spans, kept = zip(*rows)
        return pd.DataFrame({"doc_id": pd.Series(names, dtype=object), "n_bytes": [len(t) for t in texts],
                             "n_removed": n_removed, "n_spans": n_spans, "kept": kept})

    return _pack(texts, n_bins).groupBy("home").cogroup(found.groupBy("home")).applyInPandas(
        finish, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _pack(texts: DataFrame, n_bins: int) -> DataFrame:
    """Documents by the bin in which they meet their ranges, compressed together: half the shuffle of single rows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            names, values = batch.column(0).to_pylist(), batch.column(3).to_pylist()
            keys = _row_keys(batch.column(1).to_numpy(), batch.column(2).to_numpy()).tolist()
            homes: dict[int, tuple[list, list, list]] = {}
            for name, key, text in zip(names, keys, values):
                for column, value in zip(homes.setdefault(key % n_bins, ([], [], [])), (name, key, text)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(homes.keys(), pa.int64()), pa.array([compress(pickle.dumps(h)) for h in homes.values()], pa.binary())],
                                             names=["home", "parcel"])

    return small_batches(texts).mapInArrow(pack, "home bigint, parcel binary")
