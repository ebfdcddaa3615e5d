"""Ready-made corpus questions over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import contamination, licenses, mixing, periodic, personal, quality, repeats, search, similar, sketches, tokens, toxicity
from fleetlens.llm.common import table
from fleetlens.session import fresh_folder, written


def pack_and_digest(docs: DataFrame) -> DataFrame:
    """Write token ids as byte planes, read the files back and describe each document's ids.

    Per document: its place in the id stream, its number of ids and their CRC-32.
    """
    path = fresh_folder(docs.sparkSession, "token-planes")
    tokens.write_planes(docs, path, tokens.default_tokenizer())
    return tokens.read_planes(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, packed and read back."""
    return pack_and_digest(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the certified quality rules keep it."""
    counted = written(quality.with_counts(table(spark, data_dir, "documents"), ["doc_id", "lang"]), "text-counts")
    cutoffs = quality.calibrate(counted, table(spark, data_dir, "labels"))
    return quality.judge(counted, cutoffs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links (Jaccard 0.8, five words)."""
    return similar.near_duplicates(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item, and the items they come from."""
    found = contamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words every document gives to a mix of all sources with weights 5, 2 and 1."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mixed(docs).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal.find_personal_data(table(spark, data_dir, "documents"), ["doc_id"])
    counts = [personal.count(F.col("sure"), k.name).alias(f"n_{k.name}") for k in personal.SURE]
    return found.select("row.doc_id", *counts, F.sha2(personal.as_text(F.col("sure")), 256).alias("base_sha256"),
                        personal.as_text(F.concat("sure", "likely")).alias("spans"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents have."""
    cut = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that notices in each document grant, with their Dice coefficients."""
    return licenses.find_licenses(table(spark, data_dir, "documents"), ["doc_id"]).select("row.doc_id", "licenses", "scores")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is toxic, by a chain that first judges its quality."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    scored = toxicity.classify(docs, toxicity.train(docs, labels, ["junk", "toxic"]), ["doc_id"])
    junk, toxic = F.get("scores", 0), F.get("scores", 1)
    return scored.select("row.doc_id", (toxic >= toxicity.THRESHOLD).alias("toxic"), toxic.alias("p_toxic"), junk.alias("p_junk"))


def word_runs(docs: DataFrame) -> DataFrame:
    """Runs of periodically repeated words in every document: their number, the strongest one and digests.

    The digests cover all runs and the text without the repeats.
    """
    found = periodic.collapse_runs(docs, ["doc_id"])
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("top", periodic.strongest(F.col("runs")))
    return top.select(
        "row.doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def sketched_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near duplicates of every document (Jaccard 0.8, two words), found by sketches."""
    return sketches.near_duplicates(table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
