"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of hashed character n-grams.  Every
language has several centroids, found by clustering its training vectors, and
a text takes the language of the centroid with the largest cosine.  A text
farther from its centroid than nearly all of that centroid's own training
texts is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.hashing import char_ngrams
from tidewatch.llm.store import sample_per_label

BITS = 12
LENGTHS = (3,)
UNDETERMINED = "und"
_OTHER = re.compile(r"[\W\d_]+")
_ROWS = 256


@dataclass(frozen=True)
class LanguageModel:
    """One row of ``centroids`` per cluster; ``radius`` is its largest accepted cosine distance."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radius: np.ndarray


def term_counts(texts: list[str | None]) -> np.ndarray:
    """Damped frequencies of n-grams over letters and word breaks, one row per text."""
    out = np.zeros((len(texts), len(LENGTHS) << BITS), np.float32)
    for row, text in enumerate(texts):
        text = _OTHER.sub(" ", (text or "").lower())
        for block, n in enumerate(LENGTHS):
            for part in char_ngrams(text, n, BITS):
                out[row, block << BITS:(block + 1) << BITS] += np.bincount(part, minlength=1 << BITS)
    return np.sqrt(out)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def cluster(x: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means, started from means of rows ranked by their similarity to the overall mean."""
    ranked = np.argsort(x @ x.mean(axis=0), kind="stable")
    centers = unit_rows(np.vstack([x[part].mean(axis=0) for part in np.array_split(ranked, min(clusters, len(x)))]))
    for _ in range(rounds):
        nearest = np.argmax(x @ centers.T, axis=1)
        centers = unit_rows(np.vstack([x[nearest == k].mean(axis=0) if (nearest == k).any() else centers[k]
                                       for k in range(len(centers))]))
    return centers


def train(texts: list[str], languages: list[str], clusters: int = 3, accepted: float = 0.995) -> LanguageModel:
    """Fit on texts in memory; ``accepted`` is the share of a cluster's texts inside its radius."""
    counts, labels = term_counts(texts), np.array(languages, object)
    idf = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    x = unit_rows(counts * idf)
    centers, names, radius = [], [], []
    for language in sorted(set(languages)):
        own = x[labels == language]
        found = cluster(own, clusters)
        cosine = own @ found.T
        nearest = np.argmax(cosine, axis=1)
        for k in range(len(found)):
            distance = 1 - cosine[nearest == k, k]
            centers.append(found[k])
            names.append(language)
            radius.append(float(np.quantile(distance, accepted)) if len(distance) else 0.0)
    return LanguageModel(idf, np.array(centers, np.float32).reshape(len(names), len(idf)), names, np.array(radius))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  per_language: int = 800, max_chars: int = 20_000, clusters: int = 3) -> LanguageModel:
    """Fit on a bounded sample: about ``per_language`` texts of up to ``max_chars`` characters each.

    A hash of ``key`` chooses them.  Rows without a language, a text or a
    letter in it teach nothing.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= max_chars))
    sample = sample_per_label(rows, "lang", "key", per_language).toPandas()
    sample = sample.sort_values(["key", "text"]).drop_duplicates("text")
    return train(sample["text"].tolist(), sample["lang"].tolist(), clusters)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, the nearest language, its cosine, and whether the distance is acceptable.

    Texts that are null or have no letter get ``und``, similarity 0 and are
    not accepted.  Callers that want rejection to show as a language use
    ``when(accepted, language).otherwise('und')``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.iloc[start:start + _ROWS].copy()
                texts = part.pop("_text").tolist()
                readable = np.array([any(map(str.isalpha, t or "")) for t in texts])
                language, similarity = np.full(len(part), UNDETERMINED, object), np.zeros(len(part))
                accepted = np.zeros(len(part), bool)
                if readable.any() and model.languages:
                    x = unit_rows(term_counts([t for t, ok in zip(texts, readable, strict=True) if ok]) * model.idf)
                    cosine = x @ model.centroids.T
                    nearest = np.argmax(cosine, axis=1)
                    best = cosine[np.arange(len(x)), nearest]
                    language[readable] = np.array(model.languages, object)[nearest]
                    similarity[readable] = np.clip(best, 0, 1)
                    accepted[readable] = 1 - best <= model.radius[nearest]
                yield part.assign(language=language, similarity=similarity, accepted=accepted)

    schema = T.StructType([docs.schema[c] for c in keep] + [
        T.StructField("language", T.StringType()), T.StructField("similarity", T.DoubleType()),
        T.StructField("accepted", T.BooleanType())])
    return docs.select(*keep, F.col(text).alias("_text")).mapInPandas(run, schema)
