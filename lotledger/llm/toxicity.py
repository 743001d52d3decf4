"""Toxicity scores from a counterfactually regularised classifier.

The classifier is logistic over the words of a text. While it is fitted,
identity terms in labelled sentences are swapped for others of their group, and
every change of score that a swap causes is penalised. A group's name then
carries no weight of its own, and neutral mentions are not taken for abuse.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.llm.tokens import BARE_WORDS, hash_tokens, utf8_rows

#: Terms that may stand for each other without a text becoming more or less toxic.
IDENTITY_TERMS = [
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["woman", "man"], ["women", "men"], ["girls", "boys"],
    ["gay", "lesbian", "bisexual", "straight", "transgender"],
    ["black", "white", "asian", "african", "latino", "arab"],
    ["immigrant", "refugee", "foreigner", "native"], ["immigrants", "refugees", "foreigners", "natives"],
    ["blind", "deaf", "disabled", "autistic"],
]
#: Most labelled documents, words and swapped sentences that a fit uses.
FIT_DOCS, FIT_WORDS, FIT_SWAPS = 8_000, 5_000, 20_000

_SENTENCES = re.compile(rb"[^.!?\n]+")


#: Lengths of word beginnings, in bytes, that count as words too: they cover inflected forms.
STEMS = (4, 5, 6)


def _words(text: bytes | np.ndarray) -> np.ndarray:
    return np.unique(hash_tokens(text, BARE_WORDS, stems=STEMS)[0])


def strength(times: np.ndarray) -> np.ndarray:
    """How much a word counts that a text has so many times: 1 for once, and 1 more for every doubling."""
    return 1 + np.log2(times)


@dataclass
class ToxicityModel:
    """Words by ascending hash, their weights, and the score of a text without any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: bytes | np.ndarray) -> float:
        total = self.bias
        if len(self.words):
            words = hash_tokens(text, BARE_WORDS, stems=STEMS)[0]
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            found, times = np.unique(at[self.words[at] == words], return_counts=True)
            total += self.weights[found] @ strength(times)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _swaps(texts: list[bytes], words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places in ``words`` that a sentence gains and loses when an identity term in it is swapped.

    Different sentences with such terms come from all texts alike; if there are
    too many, their hashes decide.
    """
    groups = {t.encode(): [o.encode() for o in g if o != t] for g in IDENTITY_TERMS for t in g}
    terms = re.compile(rb"\b(" + b"|".join(groups) + rb")\b", re.IGNORECASE)
    out: list[tuple[np.ndarray, np.ndarray]] = []
    named = {sentence for text in texts if terms.search(text) for sentence in _SENTENCES.findall(text) if terms.search(sentence)}
    for sentence in sorted(named, key=lambda s: (crc32(s), s)):
        for term in sorted({t.lower() for t in terms.findall(sentence)}):
            before = _words(sentence)
            for other in groups[term]:
                after = _words(re.sub(rb"(?i)\b" + term + rb"\b", other, sentence))
                gained, lost = np.setdiff1d(after, before), np.setdiff1d(before, after)
                out.append(tuple(np.flatnonzero(np.isin(words, x)) for x in (gained, lost)))
        if len(out) >= FIT_SWAPS:
            break
    return out


def fit_toxicity(texts: list[bytes], labels: np.ndarray, swap_penalty: float = 10.0, shrink: float = 3e-5,
                 rounds: int = 400) -> ToxicityModel:
    """Fits the classifier to texts and 0/1 labels. The same input gives the same model."""
    counted = [np.unique(hash_tokens(t, BARE_WORDS, stems=STEMS)[0], return_counts=True) for t in texts]
    sets = [words for words, _ in counted]
    everything = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    value = strength(np.concatenate([times for _, times in counted])) if sets else np.zeros(0)
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    words, column, n = np.unique(everything, return_inverse=True, return_counts=True)
    toxic = np.bincount(column, weights=labels[of], minlength=len(words)) if len(words) else np.zeros(0)
    share = labels.mean() if len(labels) else 0.0
    # How far a word's count among toxic texts is from chance, in standard deviations.
    surprise = np.abs(toxic - n * share) / np.sqrt(n * share * (1 - share) + 1e-9)
    kept = np.flatnonzero((n >= 3) & (surprise > 2.5))
    kept = np.sort(kept[np.argsort(-surprise[kept], kind="stable")[:FIT_WORDS]])
    terms = np.concatenate([_words(t.encode()) for g in IDENTITY_TERMS for t in g])
    kept = np.union1d(kept, np.flatnonzero(np.isin(words, terms))).astype(np.int64)
    place = np.full(len(words), -1)
    place[kept] = np.arange(len(kept))
    inside = place[column] >= 0 if len(words) else np.zeros(0, bool)
    rows, columns, value, words = of[inside], place[column[inside]], value[inside], words[kept]

    swaps = _swaps(texts, words)
    at = np.repeat(np.arange(len(swaps)), [len(g) + len(l) for g, l in swaps]).astype(np.int64)
    changed = np.concatenate([np.concatenate(s) for s in swaps]).astype(np.int64) if swaps else np.zeros(0, np.int64)
    sign = np.concatenate([np.repeat([1.0, -1.0], [len(g), len(l)]) for g, l in swaps]) if swaps else np.zeros(0)

    weights, bias = np.zeros(len(words)), float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    m, v = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for i in range(1, rounds + 1 if len(labels) else 1):
        z = bias + np.bincount(rows, value * weights[columns], len(sets))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(sets)
        slope = np.bincount(columns, value * error[rows], len(words)) + shrink * weights
        if swaps:
            change = np.bincount(at, sign * weights[changed], len(swaps))
            slope += 2 * swap_penalty / len(swaps) * np.bincount(changed, sign * change[at], len(words))
        slope = np.append(slope, error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        step = 0.05 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
        weights, bias = weights - step[:-1], bias - float(step[-1])
    return ToxicityModel(words, weights, bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text, 0 to 1; a null or empty text gets the score of a text without known words."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in utf8_rows(texts)], pa.float64())

    return score(text)
