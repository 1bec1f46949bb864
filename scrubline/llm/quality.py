"""Text quality by ordinal regression on graded ratings.

One weight per hashed text feature is shared by all grades; ordered thresholds cut the weighted
sum into grades (a cumulative-link model): P(grade > k) = logistic(sum - threshold_k). This
gives every text an expected grade and the probability of reaching any grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.text import Work, hash_words, in_small_batches, map_texts, slices

BITS = 16
MAX_RATED = 5_000
#: Letters and digits by kind, so that layout and capitals count apart from the words themselves.
_SHAPES = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))
_SALTS = np.array([13, 29], np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """weights: by feature, of its share of the text. thresholds: ascending, between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every word, of every word's shape, and of every word told twice in a row."""
    raw = [t.encode() for t in texts]
    owners, bins = [], []
    for salt, form in zip(_SALTS, ([t.translate(_SHAPES) for t in raw], raw), strict=True):
        hashes, firsts = hash_words(form)
        owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
        owners.append(owner)
        bins.append(((hashes * salt) >> np.uint64(64 - BITS)).astype(np.int64))
    twice = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    owners.append(owner[1:][twice])
    bins.append(np.zeros(int(twice.sum()), np.int64))
    return np.concatenate(owners), np.concatenate(bins)


def _sums(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """The mean weight of each text's features; not a number for a text without words."""
    owner, feature = _features(texts)
    counts = np.bincount(owner, minlength=len(texts))
    return np.bincount(owner, weights[feature], len(texts)) / np.where(counts, counts, np.nan)


def tail_probabilities(sums: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade > k) for each text and threshold k."""
    return 1 / (1 + np.exp(-np.clip(sums[:, None] - thresholds[None, :], -30, 30)))


def _tails(texts: list[str], model: QualityModel) -> np.ndarray:
    """P(grade > k) by text and threshold; 0 for a text without words."""
    parts = [_sums(texts[a:b], model.weights) for a, b in slices(texts)]
    sums = np.concatenate([*parts, np.zeros(0)])
    return np.where(np.isnan(sums)[:, None], 0, tail_probabilities(sums, model.thresholds))


def fit_quality(rated: pd.DataFrame, steps: int = 120, rate: float = 0.5, penalty: float = 1e-5) -> QualityModel:
    """Train on rows of text and grade (0, 1, 2, ...) by maximum likelihood with adaptive gradient steps.

    With a single grade, every text gets that grade; without ratings, every text is kept.
    """
    grades = rated["grade"].to_numpy(int)
    top = max(int(grades.max(initial=0)), 1)
    if len(set(grades.tolist())) < 2:
        return QualityModel(np.zeros(1 << BITS), np.where(np.arange(top) < grades.min(initial=top), -20.0, 20.0))
    owner, feature = _features(rated["text"].fillna("").tolist())
    keys, counts = np.unique(owner * (1 << BITS) + feature, return_counts=True)
    owner, feature = keys >> BITS, keys & ((1 << BITS) - 1)
    share = counts / np.bincount(owner, counts, len(grades))[owner]
    above = np.array([(grades > k).mean() for k in range(top)]).clip(1e-4, 1 - 1e-4)
    start = np.log((1 - above) / above)
    # the first threshold and the logarithms of the steps between them, so that they stay in order
    free = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    weights = np.zeros(1 << BITS)
    squares, free_squares = np.full(1 << BITS, 1e-8), np.full(top, 1e-8)
    rows = np.arange(len(grades))
    for _ in range(steps):
        thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        sums = np.bincount(owner, weights[feature] * share, len(grades))
        tail = np.column_stack([np.ones(len(grades)), tail_probabilities(sums, thresholds), np.zeros(len(grades))])
        slope = tail * (1 - tail)
        chance = np.maximum(tail[rows, grades] - tail[rows, grades + 1], 1e-9)
        by_sum = (slope[rows, grades] - slope[rows, grades + 1]) / chance / len(grades)
        by_cut = np.zeros((len(grades), top + 2))
        by_cut[rows, grades] -= slope[rows, grades] / chance / len(grades)
        by_cut[rows, grades + 1] += slope[rows, grades + 1] / chance / len(grades)
        cuts = by_cut[:, 1:-1].sum(0)
        later = np.cumsum(cuts[::-1])[::-1]
        free_gradient = np.concatenate([later[:1], later[1:] * np.exp(free[1:])])
        gradient = np.bincount(feature, by_sum[owner] * share, 1 << BITS) - penalty * weights
        squares += gradient**2
        free_squares += free_gradient**2
        weights += rate * gradient / np.sqrt(squares)
        free += 0.1 * free_gradient / np.sqrt(free_squares)
    return QualityModel(weights, np.cumsum(np.concatenate([free[:1], np.exp(free[1:])])))


def rated_sample(documents: DataFrame, ratings: DataFrame, max_rows: int = MAX_RATED) -> pd.DataFrame:
    """At most max_rows rated documents, chosen by a hash of their id. ratings: doc_id and grade; null grades take no part."""
    chosen = ratings.where("grade IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "grade").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "grade"])


def score_quality(documents: DataFrame, model: QualityModel, least_grade: int = 1, key: str = "doc_id") -> DataFrame:
    """key, expected_grade, tail (probability of reaching least_grade) and kept (tail of at least a half).

    Null and empty texts hold nothing to train on: expected grade and tail are 0, and they are not kept.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    def start() -> Work:
        model = shipped.value

        def work(texts: list[str]) -> dict[str, np.ndarray]:
            tails = _tails(texts, model)
            tail = tails[:, least_grade - 1]
            return {"expected_grade": tails.sum(1), "tail": tail, "kept": tail >= 0.5}

        return work

    return map_texts(documents, key, "expected_grade double, tail double, kept boolean", start)


def keep_quality(documents: DataFrame, model: QualityModel, least_grade: int = 1) -> DataFrame:
    """The documents whose text reaches least_grade with a probability of at least a half; all columns stay."""
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def sound(texts: pd.Series) -> pd.Series:
        return pd.Series(_tails(texts.fillna("").tolist(), shipped.value)[:, least_grade - 1] >= 0.5)

    return in_small_batches(documents).where(sound("text"))
