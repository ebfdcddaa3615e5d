"""Token ids as compressed byte or bit planes, with a chunk index.

Documents are ordered by ``doc_id``, tokenised and packed into *chunks* of
whole documents. Inside a chunk the ids are cut into fixed-size blocks; each
block is transposed so that all first bytes (or bits) lie together, then all
second ones, and so on, and every plane is compressed with Zstandard. High
planes of small ids are nearly constant, so they take almost no space.

A packed corpus is a folder of Parquet files, one row per chunk:

    shard, chunk        position of the chunk in the corpus
    first               ids before the chunk in its shard
    n_ids               ids in the chunk
    doc_ids, doc_tokens the documents of the chunk and their numbers of ids
    block_ids, width    ids in a full block, planes per block
    plane_ends          end of each compressed plane in ``planes``, block by block
    planes              the compressed planes

The columns before ``planes`` are the chunk index: a reader prunes to them and
reads only the chunks it needs. Parquet brings Spark's commit protocol, so a
lost executor or a repeated task leaves no partial or double chunk.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fleetlens.llm.common import small_batches

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
CACHED_WORDS, CACHED_PIECES = 1 << 19, 1 << 18
PLANES = ("byte", "bit")

# Byte-level models read each byte as a printable character: printable Latin-1
# bytes stand for themselves, the others for the characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
SHOWN = {b: chr(256 + k) for k, b in enumerate(_HIDDEN)}


class Cache(dict):
    """A dictionary of two generations of at most ``size`` entries each.

    When the younger is full it becomes the older one, so entries in use are
    found again while those unused for a whole generation go.
    """

    def __init__(self, size: int):
        self.size, self.older = size, {}

    def keep(self, key, value: bytes) -> bytes:
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

    def __missing__(self, key) -> bytes:
        value = self.older.get(key)
        return self.keep(key, self.compute(key) if value is None else value)


class Pieces(Cache):
    """Ids of the pieces that a word splits into, as little-endian bytes, worked out on first use."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(CACHED_PIECES)
        self.tokenize = tokenizer.model.tokenize

    def compute(self, piece: str) -> bytes:
        shown = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(SHOWN)
        return array("I", [t.id for t in self.tokenize(shown)]).tobytes()


class Words(Cache):
    """Ids of white-space-delimited words, as little-endian bytes, worked out on first use.

    Holds for tokenizers that split at white space before anything else:
    a text's ids are then the ids of its words in a row.
    """

    def __init__(self, tokenizer: Tokenizer, split: str):
        super().__init__(CACHED_WORDS)
        self.tokenizer, self.find, self.pieces = tokenizer, regex.compile(split).findall, Pieces(tokenizer)
        self.normalise = tokenizer.normalizer.normalize_str
        names = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, names)) or "(?!)").search

    def compute(self, word: bytes) -> bytes:
        text = word.decode()
        if self.special(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        # Only the capital sigma has a lower case that depends on its neighbours in Python.
        text = self.normalise(text) if "\u03a3" in text else unicodedata.normalize("NFC", text).lower()
        return b"".join(map(self.pieces.__getitem__, self.find(text)))


def _word_split(settings: dict) -> str | None:
    """The pattern that cuts words into pieces, if white space always separates pieces."""
    norm, pre = settings.get("normalizer") or {}, settings.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [])
    changes = norm.get("normalizers", [])
    if [n["type"] for n in changes] != ["NFC", "Replace", "Lowercase"] or changes[1]["pattern"] != {"Regex": r"\s+"} or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    split, level = steps
    pattern = split["pattern"].get("Regex", "")
    drops_blanks = split["invert"] and split["behavior"] == "Removed" and not regex.search(pattern, " ")
    return pattern if drops_blanks and not level["use_regex"] and not level["add_prefix_space"] else None


@lru_cache(maxsize=2)
def _encoder(path: str):
    """A function from a text to its ids as little-endian 32-bit bytes."""
    tokenizer = Tokenizer.from_file(path)
    split = _word_split(json.loads(tokenizer.to_str()))
    if split is None:
        return lambda text: np.asarray(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    words = Words(tokenizer, split)
    # bytes.split() cuts at exactly the ASCII white space.
    return lambda text: b"".join(map(words.__getitem__, text.encode().split()))


def pack_block(ids: np.ndarray, planes: str, compressor) -> list[bytes]:
    """The compressed planes of one block of ids, lowest plane first."""
    cells = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == "byte":
        return [compressor.compress(cells[:, k].tobytes()) for k in range(4)]
    bits = np.unpackbits(cells, axis=1, bitorder="little")
    return [compressor.compress(np.packbits(bits[:, k]).tobytes()) for k in range(32)]


def unpack_block(planes: list[bytes], n_ids: int, decompressor) -> np.ndarray:
    """The ids of one block of 4 byte planes or 32 bit planes."""
    rows = [np.frombuffer(decompressor.decompress(p), np.uint8) for p in planes]
    if len(rows) == 32:
        bits = np.stack([np.unpackbits(r, count=n_ids) for r in rows], axis=1)
        return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel()


def write_planes(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, planes: str = "byte",
                 block_ids: int = BLOCK_IDS, chunk_ids: int = CHUNK_IDS, level: int = 3) -> None:
    """Tokenise ``docs`` in ascending ``doc_id`` order into the packed corpus ``path``.

    ``tokenizer`` is a tokenizer file that every executor can read. Each
    document ends with ``end_id``; a null or empty text is that id alone.
    Null ids sort first, repeated ids are kept and lie together. An empty
    table gives an empty corpus. Other columns are not read.
    """
    if planes not in PLANES:
        raise ValueError(f"planes must be one of {PLANES}")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("chunk", T.IntegerType()),
        T.StructField("first", T.LongType()), T.StructField("n_ids", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("doc_tokens", T.ArrayType(T.LongType())),
        T.StructField("block_ids", T.IntegerType()), T.StructField("width", T.IntegerType()),
        T.StructField("plane_ends", T.ArrayType(T.LongType())), T.StructField("planes", T.BinaryType()),
    ])
    width = 4 if planes == "byte" else 32
    end = np.asarray([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, compressor = _encoder(tokenizer), zstandard.ZstdCompressor(level=level)
        shard, first, chunk = TaskContext.get().partitionId(), 0, 0
        ids, names, sizes, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            every = np.frombuffer(b"".join(ids), "<u4")
            packed = [p for k in range(0, len(every), block_ids) for p in pack_block(every[k : k + block_ids], planes, compressor)]
            values = [shard, chunk, first, held, names, sizes, block_ids, width, np.cumsum([len(p) for p in packed]).tolist(), b"".join(packed)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=schema.names)

        types = None
        for batch in batches:
            types = types or [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(batch.schema.field(0).type),
                              pa.list_(pa.int64()), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.binary()]
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(encode(text.as_py() or "") + end)
                names.append(name)
                sizes.append(len(ids[-1]) // 4)
                held += sizes[-1]
                if held >= chunk_ids:
                    yield row()
                    first, chunk = first + held, chunk + 1
                    ids, names, sizes, held = [], [], [], 0
        if names:
            yield row()

    small_batches(ordered).mapInArrow(pack, schema).write.option("compression", "none").parquet(path)


def chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """The chunks of a packed corpus without their ids, with ``start``: all ids before the chunk.

    Only one row per shard (write task) meets in one place.
    """
    index = spark.read.parquet(path).drop("planes", "plane_ends")
    shards = index.groupBy("shard").agg(F.sum("n_ids").alias("_n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return index.join(F.broadcast(starts), "shard").withColumn("start", F.col("first") + F.col("_before")).drop("_before")


def read_planes(spark: SparkSession, path: str) -> DataFrame:
    """Unpack a corpus: ``doc_id``, ``start`` (ids before the document), ``n_tokens``, ``ids``.

    ``ids`` holds the document's ids, end id included, as little-endian
    unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    id_type = stored.schema["doc_ids"].dataType.elementType
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("doc_id", id_type),
        T.StructField("place", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for k in range(batch.num_rows):
                r = {c: batch.column(c)[k].as_py() for c in ("shard", "first", "n_ids", "doc_tokens", "plane_ends", "planes", "block_ids", "width")}
                cuts = [0, *r["plane_ends"]]
                packed = [r["planes"][a:b] for a, b in zip(cuts, cuts[1:])]
                sizes = [min(r["block_ids"], r["n_ids"] - i) for i in range(0, r["n_ids"], r["block_ids"])]
                blocks = [unpack_block(packed[i * r["width"] : (i + 1) * r["width"]], n, decompressor) for i, n in enumerate(sizes)]
                data = np.concatenate(blocks).tobytes()
                ends = np.cumsum(r["doc_tokens"])
                starts = ends - r["doc_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), r["shard"], np.int32)), batch.column("doc_ids")[k].values,
                    pa.array(starts + r["first"]), pa.array(r["doc_tokens"], pa.int64()),
                    pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                ], names=schema.names)

    docs = stored.mapInArrow(unpack, schema)
    shards = chunk_index(spark, path).where("chunk = 0").select("shard", F.col("start").alias("_before"))
    return docs.join(F.broadcast(shards), "shard").select("doc_id", (F.col("_before") + F.col("place")).alias("start"), "n_tokens", "ids")


def default_tokenizer() -> str:
    """The word-level BPE file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
