"""Toxicity categories by a classifier chain of linear models.

Categories are predicted one after another. Each logistic regression sees the
words of a text, their first letters (which stand for the stem) and, from the
second category on, the log odds of the categories before it. For training
these come from models that have not seen the document (out-of-fold
predictions), so later models learn how far earlier ones can be trusted.

The models are fitted in one task on at most ``TRAINING_ROWS`` labelled
documents, a fixed pseudo-random choice; every document is scored.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import map_texts

TRAINING_ROWS = 8_000
VOCABULARY = 1_000
FOLDS = 3
STEM = 4
THRESHOLD = 0.5

_words = re.compile(r"[^\W_]+").findall


def features(text: str | None) -> set[str]:
    """The distinct lower-case words of a text and their stems."""
    words = set(_words((text or "").lower()))
    return words | {"^" + w[:STEM] for w in words}


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 8, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge logistic regression, intercept last, by conjugate-gradient Newton steps."""
    # Single precision throughout: mixed types would copy the whole matrix at each product.
    x, y = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32), y.astype(np.float32)
    w, penalty = np.zeros(x.shape[1], np.float32), np.append(np.full(x.shape[1] - 1, ridge), 1e-3).astype(np.float32)
    for _ in range(steps):
        p = _sigmoid(x @ w)
        gradient, curve = x.T @ (p - y) + penalty * w, np.maximum(p * (1 - p), 1e-6)
        step, rest = np.zeros_like(w), -gradient
        direction, size = rest.copy(), rest @ rest
        for _ in range(12):
            if size < 1e-8:
                break
            bent = x.T @ (curve * (x @ direction)) + penalty * direction
            along = size / (direction @ bent)
            step += along * direction
            rest = rest - along * bent
            direction, size = rest + (rest @ rest) / size * direction, rest @ rest
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _telling(sets: list[set[str]], y: np.ndarray, size: int) -> list[str]:
    """The features that differ most between the classes (by their z score), least name first on ties."""
    counts: dict[str, list[int]] = {}
    for s, label in zip(sets, y.astype(int)):
        for f in s:
            counts.setdefault(f, [0, 0])[label] += 1
    names = sorted(f for f, (a, b) in counts.items() if a + b >= 3)
    n = np.array([counts[f] for f in names], float).reshape(-1, 2)
    total = np.bincount(y.astype(int), minlength=2) + 1e-9
    share = n.sum(axis=1) / total.sum()
    z = np.abs(n[:, 1] / total[1] - n[:, 0] / total[0]) / np.sqrt(share * (1 - share) * (1 / total).sum() + 1e-12)
    return [names[k] for k in np.argsort(-z, kind="stable")[:size]]


def _matrix(sets: list[set[str]], vocabulary: list[str]) -> np.ndarray:
    place = {f: k for k, f in enumerate(vocabulary)}
    x = np.zeros((len(sets), len(vocabulary)), np.float32)
    for row, s in zip(x, sets):
        row[[place[f] for f in s & place.keys()]] = 1
    return x


def fit_chain(sets: list[set[str]], labels: np.ndarray) -> list[dict[str, float]]:
    """One weight table per column of ``labels`` (0, 1 or NaN for unknown).

    ``""`` names the intercept and ``"#k"`` the log odds of category ``k``.
    """
    fold, odds, models = np.arange(len(sets)) % FOLDS, np.zeros((len(sets), 0)), []
    for column in labels.T:
        known = ~np.isnan(column)
        if len(np.unique(column[known])) < 2:  # nothing to tell apart
            models.append({"": 9.0 if known.any() and column[known][0] else -9.0})
            odds = np.hstack([odds, np.full((len(sets), 1), models[-1][""])])
            continue
        vocabulary = _telling([s for s, k in zip(sets, known) if k], column[known], VOCABULARY)
        x = np.hstack([_matrix(sets, vocabulary), odds.astype(np.float32)])
        out = np.zeros(len(sets))
        for k in range(FOLDS):
            w = fit_logistic(x[known & (fold != k)], column[known & (fold != k)])
            out[fold == k] = x[fold == k] @ w[:-1] + w[-1]
        w = fit_logistic(x[known], column[known])
        models.append(dict(zip([*vocabulary, *(f"#{k}" for k in range(odds.shape[1])), ""], w.tolist())))
        odds = np.hstack([odds, np.clip(out, -9, 9)[:, None]])
    return models


def score(text: str | None, models: list[dict[str, float]]) -> list[float]:
    """The probability of each category, in the order of the chain."""
    found, odds = features(text), []
    for model in models:
        z = model[""] + sum(sorted(model[f] for f in found & model.keys())) + sum(model.get(f"#{k}", 0.0) * o for k, o in enumerate(odds))
        odds.append(min(9.0, max(-9.0, z)))
    return [float(_sigmoid(np.float64(z))) for z in odds]


def train(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int = TRAINING_ROWS) -> list[dict[str, float]]:
    """Fit the chain on at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column per category; null is unknown.
    Without labels every probability is near 0.
    """
    chosen = labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", *categories)), "doc_id")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        models = fit_chain([features(t) for t in rows["text"]], rows[categories].to_numpy(float))
        return pd.DataFrame([(k, f, w) for k, m in enumerate(models) for f, w in m.items()], columns=["model", "feature", "weight"])

    weights = texts.withColumn("sample", F.lit(0)).groupBy("sample").applyInPandas(fit, "model int, feature string, weight double").collect()
    models: list[dict[str, float]] = [{"": -9.0} for _ in categories]
    for r in weights:
        models[r.model][r.feature] = r.weight
    return models


def classify(docs: DataFrame, models: list[dict[str, float]], keep: list[str]) -> DataFrame:
    """``row`` (the columns ``keep`` as a struct) and ``scores``, the probability of each category.

    Null and empty texts get what the models say of a text without words.
    """
    return map_texts(docs, keep, {"scores": "array<double>"}, lambda texts: [[score(t, models) for t in texts]])
