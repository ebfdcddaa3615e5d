"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, pass after pass. A
document's virtual finish time is the number of source words up to it, divided
by the source's target. Serving all queues by virtual time gives a stream in
which every prefix holds the sources in proportion to their targets; the stream
ends at the total budget.

Running totals never gather a source in one task: documents fall into about
``sqrt(rows)`` bins of the shuffled order, bins are summed, and totals within a
bin start from the sum of the bins before it. The same holds for virtual time.
What a source takes is then fixed by its last served document, so documents
are matched with one row per source and their texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import WORD
from fleetlens.session import written

_BEFORE = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Mix:
    """Weights repeat over the sources in code-point order, null last.

    The mix holds ``share`` times all words; no source gives more than
    ``passes`` times what it has.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    passes: int = 2
    seed: int = 7


def size() -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")


def _place(seed: int) -> Column:
    """A document's fixed place in the shuffled order."""
    return F.xxhash64(F.lit(seed), "doc_id")


def targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words of every source.

    Raises the level of words per weight until the budget is spent; a source
    whose share reaches ``passes`` times its size stays there and the others
    share the excess. Only totals reach the driver.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in mix.weights]), (rank % len(mix.weights) + 1).cast("int"))
    sources = written(sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight), "sources")
    limit = mix.passes * F.col("source_size")
    level, new = -1.0, 0.0
    while new > level:
        level = new
        full = limit <= level * F.col("weight")
        left, weights = sources.agg(
            mix.share * F.sum("source_size") - F.coalesce(F.sum(F.when(full, limit)), F.lit(0)),
            F.sum(F.when(~full, F.col("weight")))).first()
        new = left / weights if weights else float("inf")
    return sources.select("source", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def schedule(docs: DataFrame, mix: Mix) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` and ``last``.

    ``last`` is the pass and place of the last document the source serves
    within the budget; null if it serves none.
    """
    queue = written(docs.select("doc_id", "source", size().alias("size"), _place(mix.seed).alias("place")), "queue")
    n_bins = 1 + int(queue.count() ** 0.5)
    goals = written(targets(queue, mix), "targets")

    # The top 31 bits of the place choose the bin, so bins follow the order.
    queue = queue.where("size > 0").withColumn("bin", F.floor(F.shiftrightunsigned("place", 33) * F.lit(n_bins) / F.lit(1 << 31)))
    bins = queue.groupBy("source", "bin").agg(F.sum("size").alias("n"))
    bins = bins.select(F.col("source").alias("_source"), F.col("bin").alias("_bin"),
                       F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("bin").rowsBetween(*_BEFORE)), F.lit(0)).alias("earlier"))
    bins = bins.join(goals, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    within = F.sum("size").over(Window.partitionBy("source", "bin").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    served = queue.withColumn("upto", within).join(
        bins, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bin") == F.col("_bin")))

    # A document counts from its middle: it is served if at least half of it falls inside the budget.
    half = F.col("size") / 2
    finish = (F.col("earlier") + F.col("upto") - half + F.col("pass") * F.col("source_size")) / F.col("target")
    stream = (
        served.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(mix.passes - 1)))).where("target > 0")
        .withColumn("finish", finish).withColumn("slot", F.floor(F.col("finish") * n_bins))
        .select("source", "doc_id", "size", "pass", "bin", "place", "finish", "slot")
    )
    slots = stream.groupBy("slot").agg(F.sum("size").alias("n"))
    slots = slots.select("slot", F.coalesce(F.sum("n").over(Window.orderBy("slot").rowsBetween(*_BEFORE)), F.lit(0)).alias("before"))
    running = F.sum("size").over(Window.partitionBy("slot").orderBy("finish", "source", "place", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    budget = goals.agg(F.sum("target")).first()[0] or 0.0
    taken = stream.withColumn("running", running).join(slots, "slot").where(F.col("before") + F.col("running") - half <= budget)
    last = taken.groupBy(F.col("source").alias("_source")).agg(F.max(F.struct("pass", "bin", "place")).alias("last"))
    ends = goals.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    return ends.select("source", "source_size", "target", "last", F.lit(n_bins).alias("n_bins"))


def mixed(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Every document with the number of times the mix holds it.

    Returns ``row`` (all columns of ``docs`` as a struct), ``size``,
    ``source_size``, ``target`` and ``copies``. Texts without words, null ones
    included, have size 0 and are never taken. A null source is a source of
    its own. Rows that repeat a ``doc_id`` share its place in the order. An
    empty table gives an empty mix. Reruns give the same mix.
    """
    # Written, so that Spark knows how few rows these are and need not deal out the texts by source.
    ends = written(schedule(docs, mix).select(F.col("source").alias("_source"), "source_size", "target", "last", "n_bins"), "ends")
    rows = docs.select(F.struct("*").alias("row"), "source", size().alias("size"), _place(mix.seed).alias("place"))
    spot = F.floor(F.shiftrightunsigned("place", 33) * F.col("n_bins") / F.lit(1 << 31))
    reached = F.struct(spot.alias("bin"), "place") <= F.struct("last.bin", "last.place")
    copies = F.when((F.col("size") > 0) & F.col("last").isNotNull(), F.col("last.pass") + reached.cast("int")).otherwise(0)
    return rows.join(ends, F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "size", "source_size", "target", copies.alias("copies"))
