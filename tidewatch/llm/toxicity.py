"""Toxicity scores from a character n-gram linear classifier.

The features are the presence of character n-grams, each scaled by its naive
Bayes log-count ratio between the two classes; a logistic regression on the
scaled features gives the final weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.hashing import char_ngrams, distinct
from tidewatch.llm.store import sample_per_label

BITS = 22


@dataclass(frozen=True)
class ToxicityModel:
    """``weights[i]`` belongs to the n-gram bucket ``buckets[i]`` (ascending)."""

    lengths: tuple[int, ...]
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def present(text: str | None, lengths: tuple[int, ...]) -> np.ndarray:
    """Distinct n-gram buckets of a whole text."""
    parts = [distinct(part) for n in lengths for part in char_ngrams((text or "").lower(), n, BITS)]
    return distinct(np.concatenate(parts)) if parts else np.empty(0, np.uint32)


def train(texts: list[str], labels: np.ndarray, prior: float, lengths: tuple[int, ...] = (4, 6),
          max_features: int = 2048, steps: int = 400, penalty: float = 1e-4) -> ToxicityModel:
    """Fit the classifier on texts held in memory.

    ``prior`` is the share of label 1 in the population the texts were drawn
    from; it corrects the intercept for a balanced sample.  Only n-grams whose
    log-count ratio is significant become features.
    """
    toxic, empty = labels.astype(bool), np.empty(0, np.uint32)
    if not toxic.any() or toxic.all():
        return ToxicityModel(lengths, empty, empty.astype(float), 20.0 if toxic.any() else -20.0)
    counts = np.zeros((2, 1 << BITS), np.float32)
    for text, label in zip(texts, toxic, strict=True):
        counts[int(label), present(text, lengths)] += 1
    pos, neg = int(toxic.sum()), int((~toxic).sum())
    ratio = np.log((counts[1] + 0.5) / (pos + 1)) - np.log((counts[0] + 0.5) / (neg + 1))
    score = np.abs(ratio) / np.sqrt(1 / (counts[0] + 0.5) + 1 / (counts[1] + 0.5))
    score[counts.sum(axis=0) < 5] = 0
    chosen = np.argpartition(score, -max_features)[-max_features:]
    buckets = np.sort(chosen[score[chosen] > 3])
    active = np.zeros(1 << BITS, bool)
    active[buckets] = True
    scale = ratio[buckets]
    x = np.zeros((len(texts), len(buckets) + 1), np.float32)
    x[:, -1] = 1
    for row, text in enumerate(texts):
        grams = present(text, lengths)
        slot = np.searchsorted(buckets, grams[active[grams]])
        x[row, slot] = scale[slot]
    # Balanced example weights; Nesterov steps on the penalised logistic loss, whose
    # curvature is at most a quarter of the largest eigenvalue, found by power iteration.
    share = np.where(toxic, 0.5 / pos, 0.5 / neg).astype(np.float32)
    shrink = np.full(x.shape[1], penalty, np.float32)
    shrink[-1] = 0
    curve, direction = 1.0, np.ones(x.shape[1], np.float32)
    for _ in range(30):
        direction = x.T @ (share * (x @ (direction / np.linalg.norm(direction))))
        curve = float(np.linalg.norm(direction))
    curve = 0.3 * curve + penalty
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        error = share * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - toxic)
        w_next = ahead - (x.T @ error + shrink * ahead) / curve
        ahead, w = w_next + step / (step + 3) * (w_next - w), w_next
    shift = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    return ToxicityModel(lengths, buckets, (w[:-1] * scale).astype(np.float64), float(w[-1] + shift))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
                 per_class: int = 2000, max_chars: int = 20_000) -> ToxicityModel:
    """Fit on a bounded sample of labelled texts.

    ``labels`` has one row per labelled ``key``.  A hash of the key chooses
    about ``per_class`` rows of each class, which are few enough to broadcast,
    so the documents stay where they are.  Of the chosen documents, those with
    a text of up to ``max_chars`` characters are gathered: the driver holds at
    most ``2 * per_class * max_chars`` characters whatever the corpus size.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = sample_per_label(known, "label", "key", per_class)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") <= max_chars)
    sample = texts.join(F.broadcast(chosen), "key").toPandas()
    sample = sample.sort_values(["key", "text"]).drop_duplicates("text")
    prior = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return train(sample["text"].tolist(), sample["label"].to_numpy(), prior)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability of label 1; a null or empty text has no features and gets the intercept's."""
    buckets, weights, intercept, lengths = model.buckets, model.weights, model.intercept, model.lengths

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        active = np.zeros(1 << BITS, bool)
        active[buckets] = True
        for batch in batches:
            scores = np.full(len(batch), intercept)
            for row, value in enumerate(batch):
                value = (value or "").lower()
                hits = [part[active[part]] for n in lengths for part in char_ngrams(value, n, BITS)]
                if hits:
                    scores[row] += weights[np.searchsorted(buckets, distinct(np.concatenate(hits)))].sum()
            yield pd.Series(1 / (1 + np.exp(-np.clip(scores, -30, 30))))

    return run(text)
