"""Quality rules whose cut-offs come with a guarantee.

Four signals describe a text: symbols per word, share of words in repeated
three-word windows, share of repeated lines and mean word length. A document
is rejected when a signal exceeds its cut-off. Cut-offs are not guessed: in
each stratum (by default, language) labelled documents show how many good ones
a set of cut-offs would reject, and an exact binomial (Clopper-Pearson) bound
turns that count into an upper limit of the false-rejection rate.

Each stratum has one series of rule sets, in which one cut-off after another
gets stricter. The bad documents and a part of the good ones decide the order;
the other good ones certify the sets, and the series ends at the first that
cannot be certified. So no correction is needed within a series; between the
series the error level is divided (Bonferroni). With probability ``1 - delta``
the rules of every stratum together reject at most ``alpha`` of its good
documents.

Strata with too few labels for that are pooled. Their common rules reject at
most ``alpha`` of the good documents of the pool, mixed as in the labels; in a
single pooled stratum the share can be higher.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import map_texts
from fleetlens.session import written

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Cut-offs tried for each signal, from lenient to strict.
CUTOFFS = {
    "symbols_per_word": [2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05],
    "repeated_words": [0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05],
    "repeated_lines": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05],
    "mean_word_chars": [40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0],
}

# What a labelled document is used for: bad ones and one good one in ORDER_SHARE order a series, the others certify it.
BAD, ORDERS, CERTIFIES = 0, 1, 2
ORDER_SHARE = 8


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words lying in a window of three that occurs twice or more, first occurrence included."""
    windows = list(zip(*(words[k:] for k in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    hit = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.fromiter((times[w] > 1 for w in windows), bool, len(windows)))
    np.add.at(hit, starts, 1)
    np.add.at(hit, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(hit[:-1])))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all 0 for null."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode()
    words = data.split()  # cuts at exactly the ASCII white space
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    # Lines count when they hold a word; they are compared as they are, blanks included.
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words))


def with_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (the columns ``keep`` as a struct) and the counts of every whole text."""
    return map_texts(docs, keep, dict.fromkeys(COUNTS, "bigint"), lambda texts: list(zip(*map(text_counts, texts))) or [[]] * len(COUNTS))


def signals() -> dict[str, Column]:
    """The signals as expressions of the counts; null where a text has no words."""
    return {
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
        "repeated_lines": F.try_divide("n_dup_lines", "n_lines"),
        "mean_word_chars": F.try_divide("word_chars", "n_words"),
    }


def base_failed() -> Column:
    """Too short, or more than half of the words repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def certified(rejected: int, good: int, alpha: float, delta: float) -> bool:
    """Whether ``rejected`` of ``good`` documents prove, at level ``delta``, a rate of at most ``alpha``.

    True when a rate of ``alpha`` would show so few rejections with a
    probability of ``delta`` or less (the exact binomial lower tail).
    """
    if good == 0 or rejected >= good * alpha:
        return False
    logs = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
            + k * math.log(alpha) + (good - k) * math.log1p(-alpha) for k in range(rejected + 1)]
    return math.fsum(map(math.exp, logs)) <= delta


def least_labels(alpha: float, delta: float) -> int:
    """Good documents needed to certify a rule set that rejects none of them."""
    return math.ceil(math.log(delta) / math.log1p(-alpha))


def strictest(first: np.ndarray, n: np.ndarray, use: np.ndarray, alpha: float, delta: float) -> dict[str, float]:
    """The last certified rule set of a stratum's series: cut-offs by signal.

    Row ``i`` stands for ``n[i]`` documents used for ``use[i]``; ``first[i]``
    has for each signal the number of the most lenient cut-off they exceed.
    """
    rules: dict[str, float] = {}
    gone = np.zeros(len(n), bool)
    count = lambda rows, kind: int(n[rows & (use == kind)].sum())
    everything = np.ones(len(n), bool)
    while True:
        steps = []
        for s, (signal, cutoffs) in enumerate(CUTOFFS.items()):
            # The next cut-off that catches another bad document.
            k = first[~gone & (use == BAD), s].min(initial=len(cutoffs))
            more = gone | (first[:, s] <= k)
            lost = count(more, ORDERS)
            if k < len(cutoffs) and lost <= alpha * count(everything, ORDERS):
                steps.append(((count(more, BAD) - count(gone, BAD)) / (1 + lost - count(gone, ORDERS)), signal, cutoffs[k], more))
        if not steps:
            return rules
        _, signal, cutoff, more = max(steps, key=lambda x: x[0])
        if not certified(count(more, CERTIFIES), count(everything, CERTIFIES), alpha, delta):
            return rules
        rules[signal], gone = cutoff, more


def calibrate(counted: DataFrame, labels: DataFrame, stratum: str = "lang", alpha: float = 0.04, delta: float = 0.05) -> DataFrame:
    """Certified cut-offs: ``stratum``, ``signal``, ``cutoff``; only rules that reject known bad documents.

    ``counted`` comes from :func:`with_counts` and keeps ``doc_id`` and the
    stratum column; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad;
    others are not used). Strata with too few good labels share the rules of
    their pool. Strata without any, a pool that is still too small, and empty
    tables get no rule and reject nothing.
    """
    values = {s: F.coalesce(v, F.lit(0.0)) for s, v in signals().items()}
    first = [sum(((values[s] <= c).cast("int") for c in cutoffs), F.lit(0)).alias(s) for s, cutoffs in CUTOFFS.items()]
    use = F.when(F.col("quality") == 0, BAD).when(F.pmod(F.xxhash64("doc_id"), F.lit(ORDER_SHARE)) == 0, ORDERS).otherwise(CERTIFIES)
    marked = (
        counted.where(~base_failed())
        .withColumn("doc_id", F.col("row.doc_id"))
        .join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
        .select(F.col(f"row.{stratum}").alias("stratum"), use.alias("use"), *first)
    )
    # At most a row for each stratum, use and combination of cut-offs.
    totals = written(marked.groupBy("stratum", "use", *CUTOFFS).agg(F.count(F.lit(1)).alias("n")), "label-totals")
    good = totals.where(F.col("use") == CERTIFIES).groupBy("stratum").agg(F.sum("n").alias("good"))
    sizes = [r.good for r in good.select("good").collect()]
    enough = least_labels(alpha, delta / max(1, len(sizes)))
    series = sum(n >= enough for n in sizes) + any(n < enough for n in sizes)

    # Pooled strata have the same group, whose own stratum is null.
    pooled = F.col("good") < enough
    members = good.select(F.col("stratum").alias("member"), pooled.alias("pooled"), F.when(~pooled, F.col("stratum")).alias("own"))

    def choose(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rules = strictest(rows[list(CUTOFFS)].to_numpy(), rows["n"].to_numpy(), rows["use"].to_numpy(), alpha, delta / series)
        return pd.DataFrame([(*key, *rule) for rule in rules.items()], columns=["pooled", "own", "signal", "cutoff"])

    kind = marked.schema["stratum"].dataType.simpleString()
    grouped = totals.join(F.broadcast(members), F.col("stratum").eqNullSafe(F.col("member"))).groupBy("pooled", "own")
    rules = grouped.applyInPandas(choose, f"pooled boolean, own {kind}, signal string, cutoff double").alias("r")
    same = (F.col("r.pooled") == F.col("m.pooled")) & F.col("r.own").eqNullSafe(F.col("m.own"))
    return rules.join(F.broadcast(members.alias("m")), same).select(F.col("m.member").alias("stratum"), "signal", "cutoff")


def judge(counted: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept``: false for documents that fail the base or exceed a cut-off."""
    # At most one row per stratum and signal.
    wide = cutoffs.groupBy(F.col("stratum").alias("_stratum")).pivot("signal", list(CUTOFFS)).agg(F.first("cutoff"))
    wide = wide.select("_stratum", *[F.col(s).alias(f"_{s}") for s in CUTOFFS])
    passes = [F.coalesce(value <= F.col(f"_{s}"), F.lit(True)) for s, value in signals().items()]
    kept = ~base_failed()
    for p in passes:
        kept = kept & p
    joined = counted.join(F.broadcast(wide), F.col(f"row.{stratum}").eqNullSafe(F.col("_stratum")), "left")
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", kept).drop("_stratum", *[f"_{s}" for s in CUTOFFS])
