"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text. A window of
text that compresses better once the toxic phrases are at hand resembles them. A document's
score comes from the byte differences of all its windows, with thresholds and weights
calibrated on labelled rows that the dictionaries have not seen.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.text import Work, map_texts, words

WINDOW_WORDS = 16
ORDINARY_BYTES = 65536
TOXIC_BYTES = 4096
#: Samples of eight words each that train the ordinary dictionary, taken evenly from all ordinary texts given.
ORDINARY_SAMPLES = 75_000
MAX_LABELLED = 10_000
SAVINGS = (2, 4, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """ordinary, toxic: trained phrases. weights: of the window features, the constant last."""

    ordinary: bytes
    toxic: bytes
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]


def _bare(word: bytes) -> bytes:
    return word.strip(b".,;:!?")


def _phrases(samples: list[bytes], size: int) -> bytes:
    """The most useful segments of samples, by zstandard's trainer; few samples are used as they are."""
    try:
        return zstandard.train_dictionary(size, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _evenly(items: list[bytes], most: int) -> list[bytes]:
    """All items, or `most` of them at even distances."""
    return items if len(items) <= most else [items[i * len(items) // most] for i in range(most)]


def _grouped(items: list[bytes], size: int = 8) -> list[bytes]:
    return [b" " + b" ".join(items[i : i + size]) + b" " for i in range(0, len(items), size)]


@lru_cache(maxsize=4)
def _compressors(ordinary: bytes, toxic: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    """For ordinary phrases alone, and for toxic and ordinary ones, so that only toxic phrases differ."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=4, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    made = []
    for content in (ordinary, toxic + ordinary):
        phrases = zstandard.ZstdCompressionDict(content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        phrases.precompute_compress(compression_params=parameters)
        made.append(zstandard.ZstdCompressor(dict_data=phrases, compression_params=parameters))
    return made[0], made[1]


def window_savings(text: str, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Bytes that the toxic phrases save in each window of the text."""
    plain, informed = _compressors(ordinary, toxic)
    tokens = words(text)
    windows = [b" " + b" ".join(tokens[i : i + WINDOW_WORDS]) + b" " for i in range(0, len(tokens), WINDOW_WORDS)]
    return np.array([len(plain.compress(x)) - len(informed.compress(x)) for x in windows] or [0], float)


def _features(text: str, ordinary: bytes, toxic: bytes) -> list[float]:
    saved = window_savings(text, ordinary, toxic)
    top = np.sort(saved)[-3:]
    return [saved.mean(), top[-1], top.mean(), *((saved >= x).mean() for x in SAVINGS), math.log(len(saved)), math.log1p(max(saved.sum(), 0))]


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the last column is the constant."""
    weights = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * penalty
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
    return weights


def fit_toxicity(labelled: pd.DataFrame) -> ToxicityModel:
    """Train on rows of text and label (0 or 1). With one class only, the score is a constant."""
    labelled = labelled.reset_index(drop=True)
    texts, labels = labelled["text"].fillna("").tolist(), labelled["label"].to_numpy(int)
    # every third row is left for calibration
    learn = np.arange(len(texts)) % 3 != 2 if labels[2::3].any() and not labels[2::3].all() else np.ones(len(texts), bool)
    seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
    documents = Counter(labels[learn].tolist())
    tokens = {i: [_bare(w) for w in words(texts[i])] for i in np.flatnonzero(learn)}
    for i, own in tokens.items():
        seen[labels[i]].update(set(own))
    least = max(2, math.ceil(0.007 * documents[1]))
    share = lambda w, label: (seen[label][w] + 1) / (documents[label] + 2)
    marked = {w for w, n in seen[1].items() if w and n >= least and share(w, 1) >= 20 * share(w, 0)}
    marked = marked or {w for w, n in seen[1].items() if w and n >= 2 and share(w, 1) >= 3 * share(w, 0)}
    toxic = [w for i, own in tokens.items() if labels[i] for w in own if w in marked]
    toxic = [toxic[i] for i in np.random.default_rng(1).permutation(len(toxic))]
    ordinary = [w for i, own in tokens.items() if not labels[i] for w in own]
    model = ToxicityModel(_phrases(_evenly(_grouped(ordinary), ORDINARY_SAMPLES), ORDINARY_BYTES), _phrases(_grouped(toxic), TOXIC_BYTES), (), (), ())
    judged = np.flatnonzero(~learn) if not learn.all() else np.arange(len(texts))
    x = np.array([_features(texts[i], model.ordinary, model.toxic) for i in judged]).reshape(len(judged), -1)
    if not len(x):
        return model
    centre, scale = x.mean(0), x.std(0) + 1e-9
    weights = _logistic(np.column_stack([(x - centre) / scale, np.ones(len(x))]), labels[judged])
    return ToxicityModel(model.ordinary, model.toxic, tuple(centre), tuple(scale), tuple(weights))


def labelled_sample(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> pd.DataFrame:
    """At most max_rows labelled documents, chosen by a hash of their id.

    labels: doc_id and label. Rows without a label take no part, nor do ids that no document has.
    """
    chosen = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "label"])


def score_toxicity(documents: DataFrame, model: ToxicityModel, key: str = "doc_id") -> DataFrame:
    """key and score (0 to 1) of every whole text. Null and empty texts have no toxic phrase and get the lowest evidence."""
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    def start() -> Work:
        m = shipped.value

        def work(texts: list[str]) -> dict[str, np.ndarray]:
            if not m.weights:
                return {"score": np.zeros(len(texts))}
            x = np.array([_features(t, m.ordinary, m.toxic) for t in texts])
            z = ((x - np.array(m.centre)) / np.array(m.scale)) @ np.array(m.weights[:-1]) + m.weights[-1]
            return {"score": 1 / (1 + np.exp(-np.clip(z, -30, 30)))}

        return work

    return map_texts(documents, key, "score double", start)
