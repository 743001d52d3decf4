"""Quality scores from random-indexing word vectors and a small neural network.

Every known word, and every shape of unknown ones, has a sparse random index
vector. A word's vector adds up those of its neighbours in sampled texts. A
document is the mean of its words' vectors. A two-layer network turns that into
a probability, calibrated by a temperature on texts it was not fitted to.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.llm.tokens import WORDS_AND_MARKS, hash_tokens, utf8_rows

#: Most labelled documents a fit uses, known words, length of vectors, non-zero places of an index vector.
FIT_DOCS, KNOWN, LENGTH, PLACES = 8_000, 2_000, 64, 4
#: Unknown tokens by shape: word or mark, capitals or not; then any token that repeats the one before.
SHAPES, REPEATED = 4, 4
#: Neighbours on each side that a word's vector takes in.
REACH = 2


def _index(text: bytes | np.ndarray, known: np.ndarray) -> np.ndarray:
    """Number of each token's vector: its place among ``known`` hashes, or its shape after those."""
    hashes, first, last = hash_tokens(text, WORDS_AND_MARKS, fold_case=False)
    capitals = (first >= 65) & (first <= 90) & (last >= 65) & (last <= 90)
    out = len(known) + 2 * (WORDS_AND_MARKS[first] == 2) + capitals
    if len(known) and len(hashes):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        out = np.where(known[at] == hashes, at, out)
        out[1:][hashes[1:] == hashes[:-1]] = len(known) + REPEATED
    return out


@dataclass
class QualityModel:
    known: np.ndarray
    vectors: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def score(self, text: bytes | np.ndarray) -> float:
        return float(_probability(_forward(_pooled(text, self.known, self.vectors)[None], self.layers)[1] / self.temperature)[0])


def _pooled(text: bytes | np.ndarray, known: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    index = _index(text, known)
    if not len(index):
        return np.zeros(vectors.shape[1])
    return np.bincount(index, minlength=len(vectors)) @ vectors / len(index)


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _forward(x: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
    inner, shift, outer, bias = layers
    hidden = np.maximum(x @ inner + shift, 0)
    return hidden, hidden @ outer + bias


def word_vectors(texts: list[bytes], known: np.ndarray, seed: int) -> np.ndarray:
    """Random-indexing vectors of the known words and shapes, of equal length and without what all share."""
    n = len(known) + SHAPES + 1
    rng = np.random.default_rng(seed)
    index = np.zeros((n, LENGTH))
    for row in index:
        row[rng.choice(LENGTH, PLACES, replace=False)] = rng.choice([-1.0, 1.0], PLACES)
    near = np.zeros((n, n), np.float32)
    for text in texts:
        tokens = _index(text, known)
        for gap in range(1, REACH + 1):
            np.add.at(near, (tokens[gap:], tokens[:-gap]), 1)
    near += near.T
    context = near @ index
    context /= np.linalg.norm(context, axis=1, keepdims=True) + 1e-9
    own = index / np.sqrt(PLACES)
    return context - context.mean(axis=0) + own


def fit_quality(texts: list[bytes], labels: np.ndarray, seed: int = 0, hidden: int = 32, rounds: int = 600) -> QualityModel:
    """Fits word vectors, network and temperature to texts and 0/1 labels. The same input gives the same model."""
    sets = [np.unique(hash_tokens(t, WORDS_AND_MARKS, fold_case=False)[0]) for t in texts]
    words, n = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_counts=True)
    known = np.sort(words[np.argsort(-n, kind="stable")[:KNOWN]][np.sort(n)[::-1][:KNOWN] > 2])
    vectors = word_vectors(texts, known, seed)
    x = np.array([_pooled(t, known, vectors) for t in texts]).reshape(-1, LENGTH)
    spread = x.std(axis=0).mean() + 1e-9 if len(x) else 1.0
    x, vectors = x / spread, vectors / spread

    rng = np.random.default_rng(seed)
    held = np.arange(len(x)) % 5 == 4
    fit_x, fit_y = x[~held], labels[~held]
    share = float(labels.mean()) if len(labels) else 0.5
    parts = [rng.normal(0, (2 / LENGTH) ** 0.5, (LENGTH, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden),
             np.array(np.log((share + 1e-3) / (1 - share + 1e-3)))]
    m, v = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for i in range(1, rounds + 1 if len(fit_x) else 1):
        inner, z = _forward(fit_x, tuple(parts))
        error = (_probability(z) - fit_y) / len(fit_x)
        back = np.outer(error, parts[2]) * (inner > 0)
        slopes = [fit_x.T @ back + 1e-4 * parts[0], back.sum(axis=0), inner.T @ error + 1e-4 * parts[2], error.sum()]
        for k, slope in enumerate(slopes):
            m[k], v[k] = 0.9 * m[k] + 0.1 * slope, 0.99 * v[k] + 0.01 * slope**2
            parts[k] = parts[k] - 0.01 * (m[k] / (1 - 0.9**i)) / (np.sqrt(v[k] / (1 - 0.99**i)) + 1e-8)
    temperature = 1.0
    if held.any():
        z, y = _forward(x[held], tuple(parts))[1], labels[held]
        grid = np.geomspace(0.5, 8, 40)
        loss = [-np.mean(np.log(np.where(y == 1, p := _probability(z / t), 1 - p) + 1e-12)) for t in grid]
        temperature = float(grid[int(np.argmin(loss))])
    return QualityModel(known, vectors, tuple(parts), temperature)


def quality(text: Column, model: QualityModel) -> Column:
    """Probability that each whole text is of good quality; a null or empty text is scored as one without words."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in utf8_rows(texts)], pa.float64())

    return score(text)
