"""Ranked lexical search with the Best Position Algorithm.

A document's score for a query sums the impacts of the query's terms, which
depend on how often the document holds the term, its length and how rare the
term is. Scores are integers, so every machine ranks alike.

1. One pass over the texts counts the terms that occur in queries; these
   counts, a small part of the texts, are written.
2. Documents are searched in *shards* of bounded size. A shard keeps, per term,
   its documents by falling impact. For a query all lists are read from the top
   in step; a document met for the first time is looked up in all lists, which
   gives its score and marks its place in each. A document not yet met can only
   lie below the leading run of marked places, so the impacts there bound its
   score, more tightly than the places read last would. The search stops when
   the bound is strictly below the ``k``-th score, as equal scores are ranked by id.
3. The best of all shards are ranked together.

Queries are taken in blocks of bounded size, so neither their number nor that
of the documents is limited by one machine's memory.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.common import small_batches
from fleetlens.session import written

BLOCK_CHARS = 1 << 22
SHARD_POSTINGS = 1 << 22

# ASCII letters and digits and everything beyond ASCII belong to terms; A to Z are read in lower case.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms), ``terms`` (numbers in the vocabulary) and ``counts`` of each document."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.IntegerType()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, len(vocabulary))
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                sizes.append(len(words))
                found.append([k for k in map(vocabulary.get, words) if k is not None])
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            keys, counts = np.unique(rows * size + np.fromiter(chain.from_iterable(found), np.int64, len(rows)), return_counts=True)
            ends = pa.array(np.searchsorted(keys, np.arange(len(found) + 1) * size), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (keys % size, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=schema.names)

    return small_batches(docs.select("doc_id", "text")).mapInArrow(count, schema)


class Shard:
    """The impact lists of some documents, which are numbered in the order that breaks ties."""

    def __init__(self, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.ends, self.terms = ends, terms
        docs = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        order = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts = docs[order], impacts[order]
        self.places = np.empty(len(order), np.int64)  # of each document's terms, in the lists
        self.places[order] = np.arange(len(order))
        self.lists = np.searchsorted(terms[order], np.arange(vocabulary + 1))

    def best(self, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best documents; ``query`` maps terms to their repeats."""
        repeats = np.zeros(len(self.lists) - 1, np.int64)
        repeats[list(query)] = list(query.values())
        spans = [(self.lists[t], self.lists[t + 1], n) for t, n in query.items() if self.lists[t] < self.lists[t + 1]]
        marked, met = np.zeros(len(self.docs), bool), np.zeros(len(self.ends) - 1, bool)
        lead = [start for start, _, _ in spans]
        top, scores, depth, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, k
        while True:
            read = [self.docs[start + depth : min(end, start + depth + step)] for start, end, _ in spans]
            depth, step = depth + step, 2 * step
            new = np.unique(np.concatenate(read)) if read else top[:0]
            new = new[~met[new]]
            if len(new):
                met[new] = True
                sizes = self.ends[new + 1] - self.ends[new]
                firsts = np.cumsum(sizes) - sizes
                entries = np.arange(sizes.sum()) + np.repeat(self.ends[new] - firsts, sizes)
                places, weight = self.places[entries], repeats[self.terms[entries]]
                marked[places[weight > 0]] = True
                top = np.concatenate([top, new])
                scores = np.concatenate([scores, np.add.reduceat(weight * self.impacts[places], firsts)])
                best = np.lexsort((top, -scores))[:k]
                top, scores = top[best], scores[best]
            bound = 0
            for i, (_, end, n) in enumerate(spans):
                rest = marked[lead[i] : end]
                lead[i] = end if rest.all() else lead[i] + int(rest.argmin())
                bound += n * int(self.impacts[lead[i]]) if lead[i] < end else 0
            if all(at == end for at, (_, end, _) in zip(lead, spans)) or (len(scores) == k and bound < scores[-1]):
                return top[scores > 0], scores[scores > 0]


def _search_shards(counted: DataFrame, queries: dict[int, dict[int, int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of the ``k`` best documents of every shard for every query."""
    id_type = counted.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("doc_id", id_type), T.StructField("score", T.LongType())])

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.take(pc.sort_indices(rows["doc_id"], null_placement="at_end")).combine_chunks()
        ids, lists = rows["doc_id"].combine_chunks(), rows["terms"].combine_chunks()
        counts, ends = rows["counts"].combine_chunks().flatten().to_numpy().astype(np.int64), lists.offsets.to_numpy().astype(np.int64)
        length = 25 + 75 * rows["n"].to_numpy() * n_docs // n_terms
        found = lists.flatten().to_numpy()
        impacts = weights[found] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, np.diff(ends))))
        shard = Shard(ends - ends[0], found, impacts, len(weights))
        for number, query in queries.items():
            top, scores = shard.best(query, k)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top), number)), ids.take(pa.array(top)), pa.array(scores)], names=schema.names)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= SHARD_POSTINGS:
                yield from search(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            yield from search(pa.Table.from_batches(held))

    return small_batches(counted).mapInArrow(step, schema)


def _search_block(docs: DataFrame, items: dict[int, list[bytes]], k: int) -> DataFrame:
    vocabulary = {t: n for n, t in enumerate(sorted(set(chain.from_iterable(items.values()))))}
    queries = {number: dict(Counter(map(vocabulary.__getitem__, found))) for number, found in items.items()}
    counted = written(_count_terms(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    return written(_search_shards(counted, queries, weights, n_docs, n_terms, k), "shard-results")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every row of ``queries``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are not read. Only scores above 0 count; equal ones
    are ranked by ascending ``doc_id``, null last. Repeated rows of ``docs`` are
    ranked one by one, repeated rows of ``queries`` answered one by one. Null
    texts have no terms: such documents are never found, such queries find nothing.
    """
    numbered = written(queries.select("item_id", "text", F.monotonically_increasing_id().alias("query")), "queries")
    chars = numbered.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        rows = numbered.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").collect()
        found.append(_search_block(docs, {r["query"]: terms(r["text"]) for r in rows}, k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
