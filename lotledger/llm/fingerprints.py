"""Document fingerprints from closed syncmers.

A k-mer of a text's UTF-8 bytes is a closed syncmer if the smallest of its inner
s-mers, by hash, lies at its first or last place. That depends on the k-mer
alone, so an edit changes only the anchors it touches, wherever they move. A
fingerprint keeps every anchor with a hash below a fixed limit, one in sixteen, in
text order, so that it grows with the text and a passage of some fifty words shows
wherever it stands. Short texts keep their smallest hashes instead.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.llm.tokens import BLOCK, mix, running_sums, utf8_rows

#: Length of anchors and of their inner stretches, in bytes.
K, S = 16, 6
#: Least anchors in a fingerprint if the text has them, the hash up to which all are kept, and hex digits of each.
ANCHORS, LIMIT, DIGITS = 64, (1 << 28) - 1, 8


def _syncmers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the closed syncmers of at most BLOCK bytes."""
    sums, down = running_sums(data, fold_case=False)
    inner = mix((sums[S:] - sums[:-S]) * down[: len(data) - S + 1])
    window = K - S + 1
    least, reach = inner, 1
    while reach < window:  # minima over doubling stretches
        step = min(reach, window - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = np.flatnonzero((inner[: len(least)] == least) | (inner[window - 1 :] == least))
    return mix((sums[at + K] - sums[at]) * down[at] + np.uint64(1)), at


def _whole(text: np.ndarray) -> str:
    sums, down = running_sums(text, fold_case=False)
    return format(int(mix(sums[-1:] * down[:1])[0]) >> 32, "08x")


def fingerprint_text(text: np.ndarray) -> str:
    """Fingerprint of one text: distinct anchors in text order, in hex; empty for an empty text."""
    if not len(text):
        return ""
    if len(text) < K:  # too short for an anchor: the text itself is one
        return _whole(text)
    best = at = None
    for start in range(0, max(1, len(text) - K + 1), BLOCK - K):
        found, places = _syncmers(text[start : start + BLOCK])
        found >>= np.uint64(32)
        places = places + start
        if best is not None:
            found, places = np.concatenate((best, found)), np.concatenate((at, places))
        found, first = np.unique(found, return_index=True)
        kept = max(ANCHORS, int(np.searchsorted(found, LIMIT, "right")))
        best, at = found[:kept], places[first[:kept]]
    if not len(best):
        return _whole(text)
    return best[np.argsort(at, kind="stable")].astype(">u4").tobytes().hex()


def _reach(anchors: list[str]) -> str:
    """The greatest hash up to which a fingerprint holds all anchors of its text."""
    return "g" if len(anchors) < ANCHORS else max(*anchors, format(LIMIT, "08x"))


def compare(a: str, b: str) -> float:
    """Likeness of two fingerprints, 0 to 1: the share of text the two have in common, in the same order.

    Only anchors that both could hold are compared. Of those in both, the longest
    run in common order counts. Two empty fingerprints are alike.
    """
    if a == b:
        return 1.0
    x = [a[i : i + DIGITS] for i in range(0, len(a), DIGITS)]
    y = [b[i : i + DIGITS] for i in range(0, len(b), DIGITS)]
    if not x or not y:
        return 0.0
    limit = min(_reach(x), _reach(y))
    x, y = [v for v in x if v <= limit], [v for v in y if v <= limit]
    place = {v: i for i, v in enumerate(y)}
    ends: list[int] = []
    for at in (place[v] for v in x if v in place):
        i = bisect_left(ends, at)
        ends[i : i + 1] = [at]
    return 2 * len(ends) / (len(x) + len(y))


@F.arrow_udf(T.StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_text(t) for t in utf8_rows(texts)], pa.string())


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([compare(x or "", y or "") for x, y in zip(a, b, strict=True)], dtype="float64")


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; a null text counts as empty. Equal texts have equal fingerprints."""
    return _fingerprints(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprint columns, 0 to 1."""
    return _likeness(a, b)
