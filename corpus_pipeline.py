"""From raw documents to packed token ids: filter, deduplicate, decontaminate, mix, tokenise.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps
with their own columns; the last returns what the packed corpus holds. Between
stages the documents are written to the session's shared folder, so a lost
executor costs at most one stage's task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import contamination, mixing, quality, queries, similar
from fleetlens.llm.common import table
from fleetlens.session import written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; cut-offs come from the folder's labels."""
    cutoffs = written(quality.calibrate(quality.with_counts(docs, ["doc_id", "lang"]), table(spark, data_dir, "labels")), "cutoffs")
    return quality.judge(quality.with_counts(docs, docs.columns), cutoffs).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least ``doc_id`` of every group of near duplicates.

    Exactly one row of a group stays, also where ids are repeated; null counts as larger than all ids.
    """
    # Ids may be null or repeated, so rows get keys of their own; written, because they must not change between the reads.
    keyed = written(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("key")), "keyed")
    groups = similar.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), "class_id")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "key")
    first = keyed.select("key", order.alias("order")).join(groups, "key").groupBy("class_id").agg(F.min("order").alias("first"))
    return keyed.join(first.select("first.key"), "key", "left_semi").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return contamination.find_leaks(docs, table(spark, data_dir, "benchmark"), docs.columns).where("n_hit = 0").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents source by source to the target weights; a document taken twice is there twice."""
    return mixing.mixed(docs).select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids as compressed planes; return what the files hold of each document."""
    return queries.pack_and_digest(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_sources),
    ("token planes", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
